"""Epidemic panel reports: rates, peaks, world totals and vaccination coverage.

Inputs are two daily panels keyed by (location, date): ``case_reports`` and
``vaccination_reports``. Every job takes the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import week_start
from quarry.functions.numbers import percentage
from quarry.functions.text import integer_text_status, parse_integer_text
from quarry.operators.metrics import (group_max, group_peak_rate, latest_per_key,
                                      ratio_of_sums)
from quarry.session import work_dir
from quarry.sources.tables import create_view, read_declared, stage_table, stage_typed_table

COVERAGE_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations",
                    "rolling_people_vaccinated", "percent_population_vaccinated"]

COVERAGE_STAGED_TYPES = {"population": "decimal(18,0)", "new_vaccinations": "decimal(18,0)",
                         "rolling_people_vaccinated": "decimal(18,0)"}

COVERAGE_VIEW = "running_coverage"


def join_panels(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Inner join of the panels on (location, date), rows with a continent only.

    The continent filter is applied before the join so Parquet skips the
    aggregate rows at scan time.
    """
    c = cases.where(F.col("continent").isNotNull()).select("continent", "location", "date",
                                                           "population")
    v = vaccinations.select("location", "date",
                            parse_integer_text("new_vaccinations").alias("new_vaccinations"))
    return c.join(v, ["location", "date"], "inner")


def coverage_from_panels(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running coverage computed without joining the raw panels twice.

    Every case row of a (location, date) pairs with every vaccination row of
    that key, so the key adds ``sum(new_vaccinations) * count(case rows)`` to
    the running total. Both factors are partial aggregates of one side, the
    cumulative window runs over one row per (location, date), and the result
    joins back to the row-level join on that key. A location holding a large
    share of the rows never becomes a single window task.
    """
    c = cases.where(F.col("continent").isNotNull()).select("continent", "location", "date",
                                                           "population")
    v = vaccinations.select("location", "date",
                            parse_integer_text("new_vaccinations").alias("new_vaccinations"))
    rows = c.join(v, ["location", "date"], "inner")
    case_days = c.groupBy("location", "date").agg(F.count(F.lit(1)).alias("case_rows"))
    vacc_days = v.groupBy("location", "date").agg(F.sum("new_vaccinations").alias("day_sum"))
    days = case_days.join(vacc_days, ["location", "date"]).select(
        "location", "date", (F.col("day_sum") * F.col("case_rows")).alias("step"))
    window = (Window.partitionBy("location").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = days.select("location", "date",
                         F.sum("step").over(window).alias("rolling_people_vaccinated"))
    with_total = rows.join(totals, ["location", "date"], "left")
    return with_total.select(
        *COVERAGE_COLUMNS[:-1],
        percentage("rolling_people_vaccinated", "population").alias("percent_population_vaccinated"))


def vaccination_running_coverage(spark: SparkSession, tables_dir: str,
                                 staged_path: str | None = None) -> DataFrame:
    """Flagship: running vaccination coverage per location and date.

    Stages the result once as a typed table (counts as DECIMAL(18,0)), then
    exposes it through a named view that returns the reported types.
    """
    cases = read_declared(spark, tables_dir, "case_reports")
    vaccinations = read_declared(spark, tables_dir, "vaccination_reports")
    coverage = coverage_from_panels(cases, vaccinations)
    staged = stage_typed_table(coverage, COVERAGE_VIEW + "_staged", COVERAGE_STAGED_TYPES,
                               path=staged_path)
    view = staged.select(
        "continent", "location", "date",
        F.col("population").cast("bigint").alias("population"),
        F.col("new_vaccinations").cast("bigint").alias("new_vaccinations"),
        F.col("rolling_people_vaccinated").cast("bigint").alias("rolling_people_vaccinated"),
        "percent_population_vaccinated")
    return create_view(view, COVERAGE_VIEW)


# The query behind the lasting view. Totals come from one row per location and date, as in coverage_from_panels.
COVERAGE_VIEW_QUERY = r"""
WITH cases AS (
  SELECT continent, location, date, population FROM parquet.`{cases}` WHERE continent IS NOT NULL
), doses AS (
  SELECT location, date, CASE WHEN regexp_like(trimmed, r'^[+-]?[0-9]+(\.0*)?$')
         THEN try_cast(regexp_extract(trimmed, r'^([+-]?[0-9]+)', 1) AS BIGINT) END AS new_vaccinations
  FROM (SELECT location, date, regexp_replace(new_vaccinations, r'^\s+|\s+$', '') AS trimmed FROM parquet.`{vaccinations}`)
), totals AS (
  SELECT location, date, sum(day_sum * case_rows) OVER (PARTITION BY location ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_people_vaccinated
  FROM (SELECT location, date, count(*) AS case_rows FROM cases GROUP BY location, date)
  JOIN (SELECT location, date, sum(new_vaccinations) AS day_sum FROM doses GROUP BY location, date) USING (location, date)
)
SELECT continent, location, date, population, new_vaccinations, rolling_people_vaccinated
FROM cases JOIN doses USING (location, date) LEFT JOIN totals USING (location, date)
"""


def store_coverage_view(spark: SparkSession, cases: str, vaccinations: str, name: str = "vaccination_coverage") -> None:
    """Create or replace a catalog view of running vaccinations over two Parquet tables, given by path.

    The catalog keeps the query, so the view always shows the tables' present rows, in any session.
    """
    quoted = {"cases": cases.replace("`", "``"), "vaccinations": vaccinations.replace("`", "``")}
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {COVERAGE_VIEW_QUERY.format(**quoted)}")


def vaccination_coverage_view(spark: SparkSession, tables_dir: str, name: str = "vaccination_coverage") -> DataFrame:
    """Store the running vaccination query as a lasting view and read it from a session of its own."""
    folder = tables_dir.rstrip("/")
    store_coverage_view(spark, f"{folder}/case_reports.parquet", f"{folder}/vaccination_reports.parquet", name)
    return spark.newSession().table(name)


def latest_vaccination_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's coverage on its latest date, ranked by share."""
    cases = read_declared(spark, tables_dir, "case_reports")
    vaccinations = read_declared(spark, tables_dir, "vaccination_reports")
    return rank_latest_coverage(coverage_from_panels(cases, vaccinations))


def rank_latest_coverage(coverage: DataFrame) -> DataFrame:
    latest = latest_per_key(coverage, "location", "date",
                            ["continent", "population", "rolling_people_vaccinated",
                             "percent_population_vaccinated"], order_out="last_date")
    return (latest.select("location", "continent", "population", "last_date",
                          "rolling_people_vaccinated", "percent_population_vaccinated")
                  .orderBy(F.col("percent_population_vaccinated").desc_nulls_last(),
                           F.col("location").asc()))


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A suffix LIKE becomes a pushed-down StringEndsWith filter on the scan.
    cases = read_declared(spark, tables_dir, "case_reports")
    return cases.where(F.col("location").like("%States"))


def death_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths as a percentage of cases, per row, for locations ending in States."""
    return _states(spark, tables_dir).select(
        "location", "date", "total_cases", "total_deaths",
        percentage("total_deaths", "total_cases").alias("death_percentage"))


def infection_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases as a percentage of population, per row, for locations ending in States."""
    return _states(spark, tables_dir).select(
        "location", "date", "population", "total_cases",
        percentage("total_cases", "population").alias("percent_population_infected"))


def peak_infection_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest case count and infected share per (location, population)."""
    cases = read_declared(spark, tables_dir, "case_reports")
    peaks = group_peak_rate(cases, ["location", "population"], "total_cases", "population",
                            "highest_infection_count", "percent_population_infected")
    return peaks.orderBy(F.col("percent_population_infected").desc_nulls_last(), "location")


def _with_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "case_reports").where(F.col("continent").isNotNull())


def peak_deaths_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest cumulative deaths per location, aggregate rows excluded."""
    peaks = group_max(_with_continent(spark, tables_dir), "location", "total_deaths",
                      "total_death_count")
    return peaks.orderBy(F.col("total_death_count").desc_nulls_last(), "location")


def peak_deaths_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest single-location cumulative death count per continent."""
    peaks = group_max(_with_continent(spark, tables_dir), "continent", "total_deaths",
                      "total_death_count")
    return peaks.orderBy(F.col("total_death_count").desc_nulls_last(), "continent")


def global_case_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: summed new cases and deaths and the death percentage."""
    return ratio_of_sums(_with_continent(spark, tables_dir), "new_deaths", "new_cases",
                         "total_deaths", "total_cases", "death_percentage")


def daily_case_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World totals of new cases and deaths per date."""
    totals = ratio_of_sums(_with_continent(spark, tables_dir), "new_deaths", "new_cases",
                           "total_deaths", "total_cases", "death_percentage", keys=["date"])
    return totals.orderBy("date")


def weekly_case_totals(cases: DataFrame) -> DataFrame:
    """Sums of new cases and deaths per location and week; weeks start on Sunday."""
    return cases.groupBy("location", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))


def case_reports_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths of every location, aggregate locations included, for charts."""
    return weekly_case_totals(read_declared(spark, tables_dir, "case_reports"))


def case_reports_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate the case panel's schema, collapse repeated rows, store it typed.

    ``distinct`` runs as a partial aggregation, so even a heavily repeated row
    collapses map-side before the shuffle.
    """
    cases = read_declared(spark, tables_dir, "case_reports")
    return stage_table(cases.distinct(), target or work_dir(spark, "case_reports"))


def vaccination_text_audit(spark: SparkSession, tables_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Per location: how many count texts parse, are missing or are unusable.

    Unusable rows are written to a quarantine table as a side output.
    """
    vaccinations = read_declared(spark, tables_dir, "vaccination_reports")
    status = vaccinations.select("iso_code", "location", "date", "new_vaccinations",
                                 integer_text_status("new_vaccinations").alias("status"))
    status.where(F.col("status") == "unparsable").drop("status").write.mode("overwrite").parquet(
        quarantine_path or work_dir(spark, "vaccination_text_quarantine"))
    return status.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "parsed").alias("parsed"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "unparsable").alias("unparsable"))


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.

_PARSED_VACCINATIONS = r"""
CASE WHEN regexp_full_match(regexp_replace(new_vaccinations, '^\s+|\s+$', '', 'g'),
                            '[+-]?[0-9]+(\.0*)?')
     THEN TRY_CAST(regexp_extract(regexp_replace(new_vaccinations, '^\s+|\s+$', '', 'g'),
                                  '^([+-]?[0-9]+)', 1) AS BIGINT) END
"""

VACCINATION_RUNNING_COVERAGE_SQL = f"""
WITH j AS (
  SELECT c.continent, c.location, c.date, c.population,
         {_PARSED_VACCINATIONS} AS new_vaccinations
  FROM case_reports c JOIN vaccination_reports v
    ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
), r AS (
  SELECT *, CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
             AS rolling_people_vaccinated
  FROM j
)
SELECT continent, location, date, population, new_vaccinations, rolling_people_vaccinated,
       CAST(rolling_people_vaccinated AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0)
         AS percent_population_vaccinated
FROM r
"""

VACCINATION_COVERAGE_VIEW_SQL = f"SELECT * EXCLUDE (percent_population_vaccinated) FROM ({VACCINATION_RUNNING_COVERAGE_SQL})"

LATEST_VACCINATION_COVERAGE_SQL = f"""
WITH cov AS ({VACCINATION_RUNNING_COVERAGE_SQL}),
last AS (SELECT location, MAX(date) AS last_date FROM cov GROUP BY location)
SELECT DISTINCT c.location, c.continent, c.population, l.last_date,
       c.rolling_people_vaccinated, c.percent_population_vaccinated
FROM cov c JOIN last l ON c.location = l.location AND c.date = l.last_date
"""

DEATH_RATE_BY_DAY_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) * 100 / NULLIF(CAST(total_cases AS DOUBLE), 0) AS death_percentage
FROM case_reports WHERE location LIKE '%States'
"""

INFECTION_RATE_BY_DAY_SQL = """
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0)
         AS percent_population_infected
FROM case_reports WHERE location LIKE '%States'
"""

PEAK_INFECTION_BY_LOCATION_SQL = """
SELECT location, population, MAX(total_cases) AS highest_infection_count,
       MAX(CAST(total_cases AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0))
         AS percent_population_infected
FROM case_reports GROUP BY location, population
"""

PEAK_DEATHS_BY_LOCATION_SQL = """
SELECT location, MAX(total_deaths) AS total_death_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY location
"""

PEAK_DEATHS_BY_CONTINENT_SQL = """
SELECT continent, MAX(total_deaths) AS total_death_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent
"""

GLOBAL_CASE_TOTALS_SQL = """
SELECT CAST(SUM(new_cases) AS BIGINT) AS total_cases, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100 / NULLIF(CAST(SUM(new_cases) AS DOUBLE), 0)
         AS death_percentage
FROM case_reports WHERE continent IS NOT NULL
"""

DAILY_CASE_TOTALS_SQL = """
SELECT date, CAST(SUM(new_cases) AS BIGINT) AS total_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) * 100 / NULLIF(CAST(SUM(new_cases) AS DOUBLE), 0)
         AS death_percentage
FROM case_reports WHERE continent IS NOT NULL GROUP BY date
"""

CASE_REPORTS_WEEKLY_ROLLUP_SQL = """
SELECT location, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
FROM case_reports GROUP BY ALL
"""

CASE_REPORTS_LOAD_SQL = """
SELECT DISTINCT iso_code, continent, location, date, population, total_cases, new_cases,
       total_deaths, new_deaths, reproduction_rate
FROM case_reports
"""

VACCINATION_TEXT_AUDIT_SQL = f"""
WITH s AS (
  SELECT location,
         CASE WHEN new_vaccinations IS NULL
                   OR regexp_replace(new_vaccinations, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing'
              WHEN ({_PARSED_VACCINATIONS}) IS NOT NULL THEN 'parsed'
              ELSE 'unparsable' END AS status
  FROM vaccination_reports
)
SELECT location, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE status = 'parsed') AS parsed,
       COUNT(*) FILTER (WHERE status = 'missing') AS missing,
       COUNT(*) FILTER (WHERE status = 'unparsable') AS unparsable
FROM s GROUP BY location
"""
