"""Every query with reference SQL matches DuckDB on the smallest landed tables."""

from __future__ import annotations

import pytest

from pricelake.plans import queries
from pricelake.plans.oracles import oracle_queries
from pricelake.testing import compare, duckdb_connection

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def con(root):
    return duckdb_connection(root)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, root, con, name):
    reference = con.sql(oracle_queries()[name]).fetchall()
    rows = getattr(queries, name)(spark, root).collect()
    ok, message = compare(rows, reference)
    assert ok, message


@pytest.mark.parametrize("name,sql", [("quarantine_rows", "QUARANTINE_ROWS_SQL"),
                                      ("duplicate_rows", "DUPLICATE_ROWS_SQL")])
def test_audit_tables_match_reference_sql_apart_from_the_run_timestamp(spark, root, con, name, sql):
    from pricelake.operators import silver
    reference = con.sql(getattr(silver, sql)).fetchall()
    df = getattr(queries, name)(spark, root)
    assert df.select("dq_processed_at").distinct().count() <= 1
    ok, message = compare(df.drop("dq_processed_at").collect(), reference)
    assert ok, message


def test_decomposition_matches_brute_force(spark, root):
    """The tree rebuilt with pandas from the snapshot month's enriched rows."""
    import numpy as np
    from pricelake.operators.reports import DECOMPOSITION_PATH as path
    enriched = queries.prices_enriched(spark, root).toPandas()
    snap = enriched[enriched["date_key"] == enriched["date_key"].max()].copy()
    snap["price"] = snap["valor_centavos"] / 100.0
    expected = set()
    frontier = [((), snap)]
    for level in range(1, len(path) + 1):
        nxt = []
        for prefix, rows in frontier:
            col = path[level - 1]
            nodes = []
            for value, grp in rows.groupby(col, dropna=False, sort=False):
                value = None if (isinstance(value, float) and np.isnan(value)) else value
                nodes.append((float(np.median(grp["price"])), value, grp))
            def order(n):
                return (-n[0], n[1] is None, n[1] if n[1] is not None else 0)
            nodes.sort(key=order)
            keep = nodes if level == 1 else nodes[:5]
            for med, value, grp in keep:
                key = prefix + (value,)
                expected.add((level,) + key + (None,) * (len(path) - level) + (round(med, 6),))
                nxt.append((key, grp))
        frontier = nxt
    got = {(r["level"],) + tuple(r[c] for c in path) + (round(r["mediana_preco"], 6),)
           for r in queries.price_decomposition(spark, root).collect()}
    norm = lambda s: {tuple(int(x) if isinstance(x, (np.integer,)) else x for x in t) for t in s}
    assert norm(got) == norm(expected)


@pytest.mark.parametrize("grain", ["month", "quarter"])
@pytest.mark.parametrize("name", ["config_growth_pct", "code_growth_pct", "config_growth_abs",
                                  "median_price_trend", "type_composition_trend"])
def test_grain_parameterised_queries_match_reference_sql(spark, root, con, name, grain):
    from pricelake.operators.measures import grain_sql
    reference = con.sql(grain_sql(name, grain)).fetchall()
    rows = getattr(queries, name)(spark, root, grain=grain).collect()
    ok, message = compare(rows, reference)
    assert ok, message
