"""Data-quality rules, the report, the gate and the reasons of quarantined rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelake import contract as C
from pricelake.functions import rules as R
from pricelake.operators import quality as Q
from pricelake.operators.silver import bronze_to_silver, split_large
from tests.conftest import base_rows
from tests.test_plans import plan_of


def report_dict(df):
    return {r["rule"]: r for r in df.collect()}


def reasons_by_index(df):
    return {r["source_index"]: r["dq_reasons"] for r in Q.quarantine_reasons(df).collect()}


def test_clean_batch_passes_every_rule(bronze):
    report = report_dict(Q.dq_report(bronze(base_rows())))
    assert len(report) == 11
    assert all(r["passed"] and r["effective_action"] == "NONE" for r in report.values())
    split = bronze_to_silver(bronze(base_rows()))
    silver = split.silver.collect()
    assert len(silver) == 2
    assert {str(r["data_referencia"]) for r in silver} == {"2026-09-01"}


def test_report_order_puts_grain_before_fuel(bronze):
    rules = [r["rule"] for r in Q.dq_report(bronze(base_rows())).collect()]
    assert rules[0] == "DQ-SCHEMA-001"
    assert rules[-3:] == ["DQ-DUP-001", "DQ-GRAIN-001", "DQ-FUEL-001"]


def test_zero_price_is_quarantined(bronze):
    rows = base_rows()
    rows[0] = rows[0][:9] + (0, "R$ 0,00") + rows[0][11:]
    report = report_dict(Q.dq_report(bronze(rows)))
    assert report["DQ-PRICE-001"]["invalid_rows"] == 1
    split = bronze_to_silver(bronze(rows))
    assert split.silver.count() == 1
    assert [r["dq_reasons"] for r in split.quarantine.collect()] == ["DQ-PRICE-001"]


def test_three_identical_rows_count_three_and_leave_two_audit_rows(bronze):
    rows = base_rows() + [base_rows()[0], base_rows()[0]]
    report = report_dict(Q.dq_report(bronze(rows)))
    assert report["DQ-DUP-001"]["invalid_rows"] == 3
    assert report["DQ-DUP-001"]["severity"] == "WARNING"
    assert report["DQ-GRAIN-001"]["invalid_rows"] == 0
    split = bronze_to_silver(bronze(rows))
    dups = split.duplicates.collect()
    assert sorted(r["source_index"] for r in dups) == [2, 3]
    assert {r["dq_reasons"] for r in dups} == {"DQ-DUP-001"}
    assert split.silver.count() == 2 and split.quarantine.count() == 0


def test_missing_column_fails_the_pipeline(bronze):
    df = bronze(base_rows()).drop("codigo_fipe")
    report = Q.dq_report(df).collect()
    assert [r["rule"] for r in report] == ["DQ-SCHEMA-001"]
    assert report[0]["effective_action"] == "FAIL_PIPELINE" and report[0]["invalid_rows"] == 1
    with pytest.raises(Q.PipelineBlocked):
        Q.dq_gate(Q.dq_report(df))


def test_new_flag_with_model_year_breaks_null_002(bronze):
    rows = base_rows()
    rows[0] = rows[0][:8] + (True,) + rows[0][9:]
    assert report_dict(Q.dq_report(bronze(rows)))["DQ-NULL-002"]["invalid_rows"] == 1


def test_collision_quarantines_both_rows_with_reasons_in_order(bronze):
    rows = base_rows()
    # Same grain as row 0, priced zero: both rows collide; the zero one lists PRICE first.
    rows.append(rows[0][:3] + ("Modelo A2",) + rows[0][4:9] + (0, "R$ 0,00") + rows[0][11:])
    reasons = reasons_by_index(bronze(rows))
    assert reasons[0] == "DQ-GRAIN-001"
    assert reasons[2] == "DQ-PRICE-001|DQ-GRAIN-001"
    assert reasons[1] == ""


def test_fuel_rule_is_scoped_to_the_batch(bronze):
    september = base_rows(9)
    october = base_rows(10)
    october[0] = october[0][:5] + ("Gasolina Comum",) + october[0][6:]
    for batch in (september, october):
        assert report_dict(Q.dq_report(bronze(batch)))["DQ-FUEL-001"]["passed"]
    both = report_dict(Q.dq_report(bronze(september + october)))
    assert both["DQ-FUEL-001"]["invalid_rows"] == 2


def test_null_price_breaks_three_rules(bronze):
    rows = base_rows()
    rows[0] = rows[0][:9] + (None,) + rows[0][10:]
    assert reasons_by_index(bronze(rows))[0] == "DQ-NULL-001|DQ-PRICE-001|DQ-PRICE-002"


def test_code_with_trailing_newline_is_malformed(bronze):
    rows = base_rows()
    rows[0] = rows[0][:2] + ("001001-1\n",) + rows[0][3:]
    assert reasons_by_index(bronze(rows))[0] == "DQ-CODE-001"


def test_price_text_parsing_is_lenient_but_exact(bronze):
    rows = base_rows()
    no_break = rows[0][:10] + ("R$\u00a018.749,00",) + rows[0][11:]
    junk = rows[1][:10] + ("abc",) + rows[1][11:]
    new_car = (2, "carro", "001003-8", "Modelo C", "Marca C", "Flex", "f", float("nan"), True,
               9_000_000, "90000,00", 9, 2026)
    one_real_off = (3, "carro", "001004-6", "Modelo D", "Marca D", "Flex", "f", 2024.0, False,
                    9_000_000, "R$ 90.001,00", 9, 2026)
    reasons = reasons_by_index(bronze([no_break, junk, new_car, one_real_off]))
    assert reasons == {0: "", 1: "DQ-PRICE-002", 2: "", 3: "DQ-PRICE-002"}


def test_usual_price_texts_match_only_their_own_cents(bronze):
    prices = [(5, "R$ 0,05"), (97657440000, "R$ 976.574.400,00"), (123456, "R$ 1.234,56"), (12345, "R$ 1.234,5"),
              (123456, "R$ 1.234,65"), (99999999999999999, "R$ 999.999.999.999.999,99")]
    rows = []
    for i, price in enumerate(prices):
        row = list(base_rows()[0])
        row[2], row[9], row[10] = f"00{i}001-1", *price
        rows.append(tuple(row))
    rows = bronze(rows)
    parsed = F.coalesce(R.parsed_price_cents() != F.col(C.CENTS).cast("double"), F.lit(True))
    got = rows.orderBy(C.SOURCE_INDEX).select(R.price_text_mismatch(), parsed).collect()
    assert [r[0] for r in got][:5] == [False, False, False, True, True] and all(a == b for a, b in got)


def test_month_thirteen_and_future_model_year(bronze):
    rows = base_rows()
    rows[0] = rows[0][:11] + (13,) + rows[0][12:]
    rows[1] = rows[1][:7] + (2028.0,) + rows[1][8:]
    reasons = reasons_by_index(bronze(rows))
    assert reasons == {0: "DQ-TIME-001", 1: "DQ-TIME-002"}


def test_split_accounts_for_every_row(bronze):
    rows = base_rows() + [base_rows()[0]]
    rows.append(rows[1][:9] + (-5, "-R$ 0,05") + rows[1][11:])
    split = bronze_to_silver(bronze(rows))
    total = split.silver.count() + split.quarantine.count() + split.duplicates.count()
    assert total == len(rows)


def test_gate_lists_failed_rules_in_report_order(bronze):
    rows = base_rows() + [base_rows()[0]]
    rows[1] = rows[1][:9] + (0, "R$ 0,00") + rows[1][11:]
    gate = Q.dq_gate(Q.dq_report(bronze(rows))).collect()
    assert [r["rule"] for r in gate] == ["DQ-PRICE-001", "DQ-DUP-001"]


def test_bronze_files_with_double_and_integer_model_years(spark, workdir):
    from pricelake.sources.bronze import read_bronze_files
    from tests.conftest import BRONZE_SCHEMA
    rows = base_rows()
    spark.createDataFrame(rows, BRONZE_SCHEMA).drop("source_index").coalesce(1).write.parquet(f"{workdir}/a")
    as_int = spark.createDataFrame(rows, BRONZE_SCHEMA).drop("source_index").withColumn(
        "ano_modelo", F.col("ano_modelo").cast("bigint"))
    as_int.coalesce(1).write.parquet(f"{workdir}/b")
    df = read_bronze_files(spark, [f"{workdir}/a", f"{workdir}/b"])
    assert dict(df.dtypes)["ano_modelo"] == "double"
    assert sorted(r["source_index"] for r in df.collect()) == [0, 1, 2, 3]
    assert Q.dq_report(df).where("rule = 'DQ-DUP-001'").first()["invalid_rows"] == 4


def test_row_positions_run_on_across_files_in_name_order(spark, workdir):
    from pricelake.sources.bronze import read_bronze
    from tests.conftest import BRONZE_SCHEMA
    first = base_rows()
    second = [r[:3] + (f"Modelo {i}",) + r[4:] for i, r in enumerate(base_rows() + base_rows())]
    spark.createDataFrame(first, BRONZE_SCHEMA).drop("source_index").coalesce(1).write.parquet(f"{workdir}/in/a")
    spark.createDataFrame(second, BRONZE_SCHEMA).drop("source_index").coalesce(1).write.parquet(f"{workdir}/in/b")
    df = read_bronze(spark, f"{workdir}/in/*")
    rows = sorted((r["source_index"], r["nome_modelo"]) for r in df.collect())
    assert [i for i, _ in rows] == list(range(6))
    assert [m for _, m in rows] == ["Trilha 300 Rally", "Cargueiro 24T", *(f"Modelo {i}" for i in range(4))]


def test_profiles_of_labels_per_code(bronze):
    from pricelake.operators import profiling as P
    bike, truck = base_rows()
    code = bike[2]
    other = bike[:3] + ("Trilha 300", "Andorinha BR") + bike[5:12] + (2020,)
    unnamed = bike[:3] + (None, None) + bike[5:]
    frame = bronze([bike, bike, other, unnamed, truck, truck[:2] + (None,) + truck[3:]])
    assert [tuple(r) for r in P.brand_drift(frame).collect()] == [
        (code, "Andorinha", 2, 2026, 2026), (code, "Andorinha BR", 1, 2020, 2020)]
    assert [tuple(r) for r in P.model_name_drift(frame).collect()] == [(1, code, "Trilha 300 Rally", 2), (2, code, "Trilha 300", 1)]
    assert P.fuel_drift(frame).count() == 0
    assert [tuple(r) for r in P.attribute_cardinality(frame).limit(3).collect()] == [
        ("nome_marca", 2, 1.5, 2, 1), ("nome_modelo", 2, 1.5, 2, 1), ("tipo_veiculo", 2, 1.0, 1, 0)]
    varying = {r[0] for r in P.collision_attribution(frame).collect() if r[1]}
    assert varying == {"nome_modelo", "nome_marca"}


def test_large_batches_split_alike_and_keep_rows_in_place(spark, bronze):
    # Rows made up for the test: copies, a collision, a new vehicle, a fuel code of two names and null keys.
    first, second = base_rows()
    rows = [first, first, first, second, second[:9] + (1, "R$ 0,01") + second[11:], first[:7] + (None, True) + first[9:],
            first[:2] + (None,) + first[3:], first[:2] + (None,) + first[3:], second[:5] + ("Óleo",) + second[6:11] + (8, 2026)]
    batch = bronze(rows)
    plain, large = bronze_to_silver(batch), split_large(batch)
    for name in ("silver", "quarantine", "duplicates"):
        a, b = (getattr(s, name).drop(C.PROCESSED_AT).collect() for s in (plain, large))
        assert a and sorted(map(str, a)) == sorted(map(str, b))
    assert Q.dq_report(batch).collect() == Q.dq_report(batch, large.tagged).collect()


def test_repeated_rows_of_a_large_batch_travel_without_their_texts(bronze, monkeypatch):
    plans, stored = [], Q.stored

    def seen(frame, purpose, **options):
        plans.append(plan_of(frame))
        return stored(frame, purpose, **options)

    monkeypatch.setattr(Q, "stored", seen)
    # Rows made up for the test: all are repeated, and one of them shares its grain with another price.
    first, second = base_rows()
    batch = bronze([first, second, second[:9] + (1, "R$ 0,01") + second[11:]] * 3)
    split = split_large(batch)
    assert (split.silver.count(), split.quarantine.count(), split.duplicates.count()) == (1, 2, 6)

    def sent_with_texts(plan):
        return [s for s in plan.splitlines() if "hashpartitioning(" in s and C.PRICE_TEXT in s]

    assert sent_with_texts(plan_of(Q.copy_groups(batch))) and not any(map(sent_with_texts, plans))
