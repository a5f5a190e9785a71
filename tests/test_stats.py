"""Exploratory statistics against DuckDB renderings and hand-made edge cases."""

import math

import pytest

from tripcast.operators import stats as S
from tripcast.plans import exploration as jobs
from tests.conftest import assert_rows_match, duck, rows_of

CASES = [
    ("numeric_summary", S.NUMERIC_SUMMARY_SQL, 1e-9),
    ("pearson_correlation", S.PEARSON_CORRELATION_SQL, 1e-9),
    ("contingency_table", S.CONTINGENCY_TABLE_SQL, 0),
    ("cramers_v", S.CRAMERS_V_SQL, 1e-9),
    ("correlation_ratio", S.CORRELATION_RATIO_SQL, 1e-9),
    ("association_matrix", S.ASSOCIATION_MATRIX_SQL, 1e-9),
    ("pair_density", S.PAIR_DENSITY_SQL, 0),
]


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_stat_matches_sql(spark, mid_dir, name, sql, tol):
    actual = rows_of(getattr(jobs, name)(spark, mid_dir))
    expected = duck(mid_dir).sql(sql).fetchall()
    assert_rows_match(actual, expected, tol=tol)


def test_approximate_median_rank(spark, mid_dir):
    approx = {r["Feature"]: r for r in jobs.approx_numeric_summary(spark, mid_dir).collect()}
    prepared = jobs.prepared_rows(spark, mid_dir)
    for feature, row in approx.items():
        values = sorted(v[0] for v in prepared.select(feature).dropna().collect())
        n = len(values)
        lo = values[max(0, int(n / 2 - 0.01 * n) - 1)]
        hi = values[min(n - 1, int(n / 2 + 0.01 * n) + 1)]
        assert lo <= row["Median"] <= hi


def test_edge_cases(spark):
    # Made-up rows: a constant column, a 2 x 2 table with an empty cell, a null on one side.
    rows = [("a", "x", 1.0, 5.0), ("a", "x", 2.0, 5.0), ("b", "y", 3.0, 5.0), ("a", "y", None, 5.0)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, n1 double, n2 double")
    r = S.pearson_correlation(df, ["n1", "n2"]).first()
    assert r["n_pairs"] == 3 and r["r"] is None
    v = S.cramers_v(S.contingency_table(df, ["c1", "c2"])).first()["cramers_v"]
    # chi2 with Yates over cells (a,x)=2, (a,y)=1, (b,x)=0, (b,y)=1 and margins 3/1 by 2/2.
    cells = [(2, 3, 2), (1, 3, 2), (0, 1, 2), (1, 1, 2)]
    chi2 = sum(max(0.0, abs(o - rt * ct / 4) - 0.5) ** 2 / (rt * ct / 4) for o, rt, ct in cells)
    assert v == pytest.approx(math.sqrt(chi2 / 4))
    single = spark.createDataFrame([("a", "x"), ("a", "y")], "c1 string, c2 string")
    assert S.cramers_v(S.contingency_table(single, ["c1", "c2"])).first()["cramers_v"] is None
    eta = S.correlation_ratio(df, ["c1"], ["n2"]).first()["eta"]
    assert eta == 0.0
