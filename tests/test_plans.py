"""Physical-plan properties of the main queries on the smallest landed tables."""

from __future__ import annotations

import contextlib
import io

import pytest

from pricelake.plans import queries


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", ["market_kpis", "brand_positioning", "snapshot_distribution",
                                  "latest_brand_summary"])
def test_snapshot_queries_prune_the_fact_to_one_month(spark, root, name):
    df = getattr(queries, name)(spark, root)
    df.collect()
    text = plan_of(df)
    assert "PartitionFilters: [isnotnull(date_key" in text
    assert "= " in text.split("PartitionFilters: [isnotnull(date_key")[1].split("]")[0]


@pytest.mark.parametrize("name", ["dq_report", "monthly_market_summary", "vehicle_type_summary",
                                  "price_decomposition", "collision_attribution", "median_price"])
def test_no_python_evaluation_and_no_cartesian_product_over_rows(spark, root, name):
    df = getattr(queries, name)(spark, root)
    df.collect()
    text = plan_of(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_column_pruning_reaches_the_scan(spark, root):
    df = queries.coverage_counts(spark, root)
    df.collect()
    text = plan_of(df)
    scans = text.split("Scan parquet")[1:]
    fact_scans = [s for s in scans if "fct_fipe_prices" in s.split("ReadSchema")[0]]
    assert fact_scans
    for scan in fact_scans:
        schema = scan.split("ReadSchema:")[1].splitlines()[0]
        assert "valor_centavos" not in schema


def test_quality_report_reads_bronze_once(spark, root):
    df = queries.dq_report(spark, root)
    df.collect()
    text = plan_of(df)
    final = text.split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1


def test_split_reads_bronze_once(spark, root):
    from pricelake.operators.silver import bronze_to_silver
    from pricelake.sources.bronze import read_bronze
    df = bronze_to_silver(read_bronze(spark, f"{root}/price_history.parquet")).quarantine
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1


def test_large_split_leaves_rows_of_their_own_grain_in_place(spark, root):
    from pricelake.operators.quality import rows_by_grain
    from pricelake.sources.bronze import read_bronze
    alone, shared = rows_by_grain(read_bronze(spark, f"{root}/price_history.parquet"))
    assert alone.count() > 10 * shared.count() > 0
    assert "hashpartitioning" not in plan_of(alone) and "rangepartitioning" not in plan_of(alone)


@pytest.mark.parametrize("name", ["duplicate_profile", "collision_attribution"])
def test_collision_profiles_compare_only_rows_that_share_their_grain(spark, root, name):
    assert "price_history.parquet" not in plan_of(getattr(queries, name)(spark, root))


def test_labels_are_combined_where_rows_are_read_without_sorting_them(spark, root):
    from pricelake.operators.star import latest_labels
    steps = plan_of(latest_labels(queries.bronze_to_silver(spark, root))).split("Scan parquet")[0].splitlines()
    assert [s for s in steps if "Aggregate" in s][-1].split()[-2] == "HashAggregate"
