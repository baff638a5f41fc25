import pytest

from quarry.plans import panels
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("vaccination_running_coverage", panels.VACCINATION_RUNNING_COVERAGE_SQL),
    ("vaccination_coverage_view", panels.VACCINATION_COVERAGE_VIEW_SQL),
    ("latest_vaccination_coverage", panels.LATEST_VACCINATION_COVERAGE_SQL),
    ("death_rate_by_day", panels.DEATH_RATE_BY_DAY_SQL),
    ("infection_rate_by_day", panels.INFECTION_RATE_BY_DAY_SQL),
    ("peak_infection_by_location", panels.PEAK_INFECTION_BY_LOCATION_SQL),
    ("peak_deaths_by_location", panels.PEAK_DEATHS_BY_LOCATION_SQL),
    ("peak_deaths_by_continent", panels.PEAK_DEATHS_BY_CONTINENT_SQL),
    ("global_case_totals", panels.GLOBAL_CASE_TOTALS_SQL),
    ("daily_case_totals", panels.DAILY_CASE_TOTALS_SQL),
    ("case_reports_load", panels.CASE_REPORTS_LOAD_SQL),
    ("case_reports_weekly_rollup", panels.CASE_REPORTS_WEEKLY_ROLLUP_SQL),
    ("vaccination_text_audit", panels.VACCINATION_TEXT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, sql):
    df = getattr(panels, name)(spark, tables)
    assert_same_rows(df, duck(tables), sql)


def test_running_total_literal_case(spark):
    # (day, value): equal days share a total; NULL until the first value.
    from quarry.operators.metrics import running_total
    df = spark.createDataFrame([("k", 1, None), ("k", 2, 5), ("k", 2, 7), ("k", 3, None)],
                               "k string, d int, v int")
    out = running_total(df, "k", "d", "v", "r").orderBy("d", "v").collect()
    assert [r.r for r in out] == [None, 12, 12, 12]


def test_running_total_ends_at_group_sum(spark, tables):
    from pyspark.sql import functions as F
    cov = panels.vaccination_running_coverage(spark, tables)
    last = panels.rank_latest_coverage(cov)
    sums = cov.groupBy("location").agg(F.sum("new_vaccinations").alias("s"))
    bad = last.join(sums, "location").where(~F.col("s").eqNullSafe(F.col("rolling_people_vaccinated")))
    assert bad.count() == 0


def test_latest_coverage_order(spark, tables):
    rows = panels.latest_vaccination_coverage(spark, tables).collect()
    keys = [(r.percent_population_vaccinated is None, -(r.percent_population_vaccinated or 0), r.location)
            for r in rows]
    assert keys == sorted(keys)


def test_percentage_null_on_zero(spark):
    from quarry.functions.numbers import percentage
    df = spark.createDataFrame([(1, 8), (1, 0), (None, 5)], "n int, d int")
    assert [r[0] for r in df.select(percentage("n", "d")).collect()] == [12.5, None, None]


def test_schema_check_fails_early(spark, tmp_path):
    from quarry.sources.tables import SchemaMismatch, read_declared
    bad = spark.createDataFrame([("x", 1)], "location string, population int")
    bad.write.parquet(str(tmp_path / "case_reports.parquet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, str(tmp_path), "case_reports")


def test_weekly_totals_start_on_sunday(spark):
    import datetime as dt
    rows = [("A", dt.date(2021, 1, 2), 1, None), ("A", dt.date(2021, 1, 3), 10, None),
            ("A", dt.date(2021, 1, 9), -4, None), ("a", dt.date(2021, 1, 9), None, 2)]
    cases = spark.createDataFrame(rows, "location string, date date, new_cases long, new_deaths long")
    assert {tuple(r) for r in panels.weekly_case_totals(cases).collect()} == {
        ("A", dt.date(2020, 12, 27), 1, None), ("A", dt.date(2021, 1, 3), 6, None),
        ("a", dt.date(2021, 1, 3), None, 2)}


def test_the_view_shows_later_rows_in_other_sessions(spark, tmp_path):
    import datetime as dt
    day = lambda n: dt.date(2021, 1, n)
    cases, doses = str(tmp_path / "case `reports`"), str(tmp_path / "doses")
    write = lambda rows, schema, path: spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
    write([("Asia", "A", day(n), 100) for n in (1, 2)] + [(None, "World", day(1), 9)], "continent string, location string, date date, population long", cases)
    write([("A", day(1), " 5 "), ("World", day(1), "9")], "location string, date date, new_vaccinations string", doses)
    panels.store_coverage_view(spark, cases, doses, "doses_so_far")
    read = lambda: [tuple(r)[2:] for r in spark.newSession().table("doses_so_far").orderBy("date").collect()]
    assert read() == [(day(1), 100, 5, 5)]
    write([("A", day(2), "7.0")], "location string, date date, new_vaccinations string", doses)
    assert read() == [(day(1), 100, 5, 5), (day(2), 100, 7, 12)]
    panels.store_coverage_view(spark, cases, doses, "doses_so_far")
    assert [t.name for t in spark.catalog.listTables()].count("doses_so_far") == 1
