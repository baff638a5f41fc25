import pytest
from pyspark.sql import functions as F

from quarry.plans import population as pop
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("column_profile", pop.COLUMN_PROFILE_SQL),
    ("null_counts", pop.NULL_COUNTS_SQL),
    ("distinct_counts", pop.DISTINCT_COUNTS_SQL),
    ("numeric_describe", pop.NUMERIC_DESCRIBE_SQL),
    ("correlation_matrix", pop.CORRELATION_MATRIX_SQL),
    ("box_statistics", pop.BOX_STATISTICS_SQL),
    ("top_population_share", pop.TOP_POPULATION_SHARE_SQL),
    ("continent_mean_populations", pop.CONTINENT_MEAN_POPULATIONS_SQL),
    ("continent_year_means_transposed", pop.CONTINENT_YEAR_MEANS_TRANSPOSED_SQL),
    ("continent_series_points", pop.CONTINENT_SERIES_POINTS_SQL),
    ("continent_name_search", pop.CONTINENT_NAME_SEARCH_SQL),
    ("population_trend_fit", pop.POPULATION_TREND_FIT_SQL),
    ("population_profile", pop.POPULATION_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, sql):
    df = getattr(pop, name)(spark, tables)
    tol = 1e-6 if name in ("population_trend_fit", "correlation_matrix") else 1e-9
    assert_same_rows(df, duck(tables), sql, rel_tol=tol)


def test_distinct_estimates_within_ten_percent(spark, tables):
    exact = {r.column_name: r.distinct_count for r in pop.distinct_counts(spark, tables).collect()}
    approx = {r.column_name: r.distinct_estimate
              for r in pop.distinct_counts_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.1 * n, (c, n, approx[c])


def test_approx_quartiles_within_rank_bound(spark, tables):
    con = duck(tables)
    got = pop.numeric_quartiles_approx(spark, tables).collect()
    for r in got:
        c = r.column_name
        cond = f"{c} IS NOT NULL" + (f" AND lower(CAST({c} AS VARCHAR)) <> 'nan'" if c != "rank" else "")
        vals = sorted(v[0] for v in con.execute(f"SELECT {c} FROM area_population WHERE {cond}").fetchall())
        n = len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (c, p, q)


def test_literal_statistics(spark):
    from quarry.operators import profiling
    df = spark.createDataFrame([(1.0, 1.0, 2.0, 5.0), (2.0, 2.0, 4.0, 5.0), (3.0, 3.0, 7.0, 5.0),
                                (4.0, None, 100.0, 5.0), (100.0, None, None, 5.0)],
                               "a double, x double, y double, k double")
    four = profiling.describe_numeric(df.where(F.col("a") < 50), ["a"]).collect()[0]
    assert (four.q25, four.q50, four.q75) == (1.75, 2.5, 3.25)
    box = profiling.box_statistics(df, ["a"]).collect()[0]
    assert (box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker, box.outliers) == \
        (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    corr = {(r.column_a, r.column_b): r.correlation
            for r in profiling.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert abs(corr[("x", "y")] - 0.993399) < 1e-6
    assert corr[("k", "k")] is None and corr[("x", "k")] is None


def test_exact_quantiles_with_ties(spark):
    import numpy as np
    from quarry.operators import profiling
    rng = np.random.default_rng(7)
    tied = np.where(rng.random(20000) < 0.7, 0.5, rng.normal(size=20000))
    columns = {"tied": tied, "rounded": np.round(rng.normal(size=5000), 1), "three": np.array([5.0, 1.0, 3.0]),
               "one": np.array([4.0]), "two": np.array([-1.0, 2.0])}
    rows = [(name, float(v)) for name, values in columns.items() for v in values]
    long = spark.createDataFrame(rows, "column_name string, value double")
    got = {r.column_name: r[1:] for r in profiling.exact_quantiles(long, [0, 0.1, 0.25, 0.5, 0.9, 1]).collect()}
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        assert np.allclose(got[name], np.percentile(values, [0, 10, 25, 50, 90, 100]), rtol=0, atol=1e-12), name
    sizes = [r["count"] for r in profiling.counted_values(long).groupBy("part").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_exact_quantiles_of_nothing(spark):
    from quarry.operators import profiling
    empty = spark.createDataFrame([], "column_name string, value double")
    assert profiling.exact_quantiles(empty, [0.5], names=["median"]).collect() == []
