"""Territory population profiling: schema, missing and distinct values,
statistics, correlation, box plots, continent comparisons and growth trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.operators.metrics import group_means
from quarry.operators.reshape import pivot_labels
from quarry.session import work_dir
from quarry.sources.csv import read_csv
from quarry.sources.schemas import AREA_POPULATION
from quarry.sources.tables import read_declared, stage_table

# The census-year population columns sit at zero-based positions 5 to 12.
YEAR_COLUMNS = slice(5, 13)

# Continents compared side by side in the transposed year table.
CONTINENTS = ["Africa", "Asia", "Europe", "North America", "Oceania", "South America"]

CONTINENT_SEARCH_PATTERN = "Oceania"


def _areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "area_population")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of each column, with row count."""
    prof = profiling.column_profile(_areas(spark, tables_dir))
    return prof.select(F.col("position").cast("int").alias("position"), "column_name",
                       "data_type", "non_missing", "row_count")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per column."""
    return profiling.null_counts(_areas(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-missing values per column."""
    return profiling.distinct_counts(_areas(spark, tables_dir))


def distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-missing values per column (within a few percent)."""
    return profiling.distinct_counts(_areas(spark, tables_dir), approximate=True)


def numeric_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per numeric column."""
    return profiling.describe_numeric(_areas(spark, tables_dir))


def numeric_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile sketches per numeric column, in bounded memory."""
    return profiling.approx_quantiles(_areas(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return profiling.correlation_matrix(_areas(spark, tables_dir))


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per numeric column."""
    return profiling.box_statistics(_areas(spark, tables_dir))


def top_population_share(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` territories with the largest share of world population."""
    top = profiling.top_k(_areas(spark, tables_dir), "world_population_pct", k, "area_code")
    return top.select("position", "area_code", "area_name", "continent", "pop_2022",
                      "world_population_pct")


def continent_means(areas: DataFrame) -> DataFrame:
    means = group_means(areas, "continent", profiling.numeric_columns(areas))
    return means.orderBy(F.col("pop_2022").desc_nulls_last(), "continent")


def continent_mean_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every numeric column per continent, ranked by mean 2022 population."""
    return continent_means(_areas(spark, tables_dir))


def _year_long(areas: DataFrame) -> DataFrame:
    years = areas.columns[YEAR_COLUMNS]
    rows = [F.struct(F.lit(c).alias("label"), F.col("continent"),
                     F.when(~F.isnan(c), F.col(c)).alias("value")) for c in years]
    return areas.select(F.inline(F.array(*rows)))


def continent_year_means_transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census years as rows, continents as columns, mean population in cells."""
    long = _year_long(_areas(spark, tables_dir))
    rename = {c: c.lower().replace(" ", "_") for c in CONTINENTS}
    wide = pivot_labels(long, "label", "continent", "value", CONTINENTS, F.avg, rename)
    return wide.orderBy("label")


def continent_series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean population per census year and continent, with the point count."""
    long = _year_long(_areas(spark, tables_dir)).where(F.col("continent").isNotNull())
    points = long.groupBy("label", "continent").agg(F.avg("value").alias("mean_population"),
                                                    F.count("value").alias("n"))
    year = F.regexp_extract("label", r"([0-9]+)$", 1).cast("int")
    return points.select(year.alias("year"), "continent", "mean_population", "n")


def continent_name_search(spark: SparkSession, tables_dir: str,
                          pattern: str = CONTINENT_SEARCH_PATTERN) -> DataFrame:
    """Territories whose continent contains a case-sensitive regex match."""
    return _areas(spark, tables_dir).where(F.col("continent").rlike(pattern))


def population_csv_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the population table from header-first CSV files, declared schema."""
    return read_csv(spark, csv_dir, AREA_POPULATION)


def trend_fit(areas: DataFrame) -> DataFrame:
    """Least-squares line of ln(population) on census year, per territory.

    Pure column arithmetic over the eight year columns: no shuffle at all.
    """
    years = areas.columns[YEAR_COLUMNS]
    points = F.filter(
        F.array(*[F.struct(F.lit(int(c.split("_")[-1])).cast("double").alias("x"),
                           F.when((F.col(c) > 0) & ~F.isnan(c), F.ln(c)).alias("y"))
                  for c in years]),
        lambda p: p["y"].isNotNull())
    with_points = areas.select("area_code", points.alias("__p"))
    n = F.size("__p")
    mean_x = F.aggregate("__p", F.lit(0.0), lambda acc, p: acc + p["x"]) / n
    mean_y = F.aggregate("__p", F.lit(0.0), lambda acc, p: acc + p["y"]) / n
    fitted = with_points.select("area_code", n.alias("points"), "__p", mean_x.alias("__mx"),
                                mean_y.alias("__my"))
    sxy = F.aggregate("__p", F.lit(0.0),
                      lambda acc, p: acc + (p["x"] - F.col("__mx")) * (p["y"] - F.col("__my")))
    sxx = F.aggregate("__p", F.lit(0.0),
                      lambda acc, p: acc + (p["x"] - F.col("__mx")) * (p["x"] - F.col("__mx")))
    slope = F.when(F.col("points") >= 2, F.try_divide(sxy, sxx))
    out = fitted.select("area_code", F.col("points").cast("int").alias("points"),
                        slope.alias("slope"), "__mx", "__my")
    return out.select("area_code", "points", "slope",
                      (F.col("__my") - F.col("slope") * F.col("__mx")).alias("intercept"),
                      (F.exp("slope") - F.lit(1.0)).alias("annual_growth"))


def population_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-linear growth trend through each territory's census populations."""
    return trend_fit(_areas(spark, tables_dir))


def population_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole profile, one row per column; writes the companion tables of the run.

    The correlation matrix, continent means and box statistics are written
    beside the profile so one run produces every table of the report.
    """
    areas = _areas(spark, tables_dir)
    target = out_dir or work_dir(spark, "population_profile")
    profiling.correlation_matrix(areas).write.mode("overwrite").parquet(f"{target}/correlation")
    continent_means(areas).write.mode("overwrite").parquet(f"{target}/continent_means")
    quart = stage_table(profiling.quartiles(areas), f"{target}/quartiles")
    profiling.box_statistics(areas, quartile_table=quart).write.mode("overwrite").parquet(
        f"{target}/box_statistics")
    profile = profiling.profile_table(areas, quartile_table=quart)
    profile.write.mode("overwrite").parquet(f"{target}/profile")
    return spark.read.parquet(f"{target}/profile")


# Reference SQL (DuckDB). NaN counts as missing, as in the jobs.

_NUMERIC = ["rank", "pop_2022", "pop_2020", "pop_2015", "pop_2010", "pop_2000", "pop_1990",
            "pop_1980", "pop_1970", "area_km2", "density_km2", "growth_rate",
            "world_population_pct"]
_ALL = ["area_code", "rank", "area_name", "capital", "continent"] + _NUMERIC[1:]
_TYPES = {c: ("string" if c in ("area_code", "area_name", "capital", "continent")
              else "bigint" if c == "rank" else "double") for c in _ALL}


def _present_sql(c: str) -> str:
    # Tested through text: DuckDB folds isnan() away using Parquet statistics that omit NaN.
    return (f"CASE WHEN lower(CAST({c} AS VARCHAR)) <> 'nan' THEN {c} END"
            if _TYPES[c] == "double" else c)


_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({_present_sql(c)} AS DOUBLE) AS value FROM area_population"
    for c in _NUMERIC)

NUMERIC_DESCRIBE_SQL = f"""
WITH long AS ({_LONG_SQL})
SELECT column_name, COUNT(value) AS count, AVG(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN STDDEV_SAMP(value) END AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, MAX(value) AS max
FROM long GROUP BY column_name
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{_TYPES[c]}' AS data_type, "
    f"COUNT({_present_sql(c)}) AS non_missing, COUNT(*) AS row_count FROM area_population"
    for i, c in enumerate(_ALL))

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({_present_sql(c)}) AS missing FROM area_population"
    for c in _ALL)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {_present_sql(c)}) AS distinct_count "
    f"FROM area_population" for c in _ALL)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    f"THEN regr_sxy(y, x) / (sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))) END AS correlation "
    f"FROM (SELECT CAST({_present_sql(a)} AS DOUBLE) AS x, CAST({_present_sql(b)} AS DOUBLE) AS y "
    f"FROM area_population)"
    for a in _NUMERIC for b in _NUMERIC)

BOX_STATISTICS_SQL = f"""
WITH long AS ({_LONG_SQL}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
       MIN(CASE WHEN l.value >= f.q1 - 1.5 * f.iqr AND l.value <= f.q3 + 1.5 * f.iqr THEN l.value END)
         AS lower_whisker,
       MAX(CASE WHEN l.value >= f.q1 - 1.5 * f.iqr AND l.value <= f.q3 + 1.5 * f.iqr THEN l.value END)
         AS upper_whisker,
       COUNT(*) FILTER (WHERE l.value < f.q1 - 1.5 * f.iqr OR l.value > f.q3 + 1.5 * f.iqr) AS outliers
FROM f JOIN long l ON l.column_name = f.column_name
GROUP BY f.column_name, f.q1, f.median, f.q3
"""

TOP_POPULATION_SHARE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY world_population_pct DESC, area_code) AS INTEGER) AS position,
       area_code, area_name, continent, pop_2022, world_population_pct
FROM area_population WHERE lower(CAST(world_population_pct AS VARCHAR)) <> 'nan'
ORDER BY world_population_pct DESC, area_code LIMIT 10
"""

CONTINENT_MEAN_POPULATIONS_SQL = "SELECT continent, " + ", ".join(
    f"AVG(CAST({_present_sql(c)} AS DOUBLE)) AS {c}" for c in _NUMERIC) + \
    " FROM area_population WHERE continent IS NOT NULL GROUP BY continent"

_YEAR_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS label, continent, {_present_sql(c)} AS value FROM area_population"
    for c in _NUMERIC[1:9])

CONTINENT_YEAR_MEANS_TRANSPOSED_SQL = f"WITH long AS ({_YEAR_LONG_SQL}) SELECT label, " + ", ".join(
    f"AVG(value) FILTER (WHERE continent = '{c}') AS {c.lower().replace(' ', '_')}"
    for c in CONTINENTS) + " FROM long GROUP BY label"

CONTINENT_SERIES_POINTS_SQL = f"""
WITH long AS ({_YEAR_LONG_SQL})
SELECT CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) AS year, continent,
       AVG(value) AS mean_population, COUNT(value) AS n
FROM long WHERE continent IS NOT NULL GROUP BY label, continent
"""

CONTINENT_NAME_SEARCH_SQL = """
SELECT * FROM area_population WHERE regexp_matches(continent, 'Oceania')
"""

_TREND_LONG_SQL = " UNION ALL ".join(
    f"SELECT area_code, CAST({c.split('_')[1]} AS DOUBLE) AS x, "
    f"CASE WHEN {c} > 0 AND lower(CAST({c} AS VARCHAR)) <> 'nan' THEN ln({c}) END AS y FROM area_population"
    for c in _NUMERIC[1:9])

POPULATION_TREND_FIT_SQL = f"""
WITH long AS ({_TREND_LONG_SQL}),
fit AS (
  SELECT area_code, CAST(COUNT(y) AS INTEGER) AS points,
         CASE WHEN COUNT(y) >= 2 THEN regr_slope(y, x) END AS slope,
         CASE WHEN COUNT(y) >= 2 THEN regr_intercept(y, x) END AS intercept
  FROM long GROUP BY area_code
)
SELECT area_code, points, slope, intercept, exp(slope) - 1 AS annual_growth FROM fit
"""

POPULATION_PROFILE_SQL = f"""
WITH base AS ({COLUMN_PROFILE_SQL}), d AS ({DISTINCT_COUNTS_SQL}), n AS ({NUMERIC_DESCRIBE_SQL})
SELECT base.position, base.column_name, base.data_type, base.row_count, base.non_missing,
       base.row_count - base.non_missing AS missing, d.distinct_count, n.mean, n.std, n.min,
       n.q25 AS q1, n.q50 AS median, n.q75 AS q3, n.max
FROM base JOIN d USING (column_name) LEFT JOIN n USING (column_name)
"""
