"""Property-sale cleanup: dates, address fill and splits, flags, duplicates.

Each step is its own job so it can be audited, and
``property_sales_cleanup`` chains them into the cleaned table. Results are
always written to a new location; the raw table is never changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.text import recode_values, split_at_first, split_from_right
from quarry.operators.cleaning import (dedupe_keep_first, fill_from_peers, find_duplicates,
                                       peer_candidates, with_previous)
from quarry.operators.metrics import value_counts
from quarry.session import work_dir
from quarry.sources.tables import read_declared, stage_table

SALE_KEY = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]

VACANT_FLAG_CODES = {"Y": "Yes", "N": "No"}  # short flag -> spelled-out flag

DROPPED_AFTER_CLEANUP = ["property_address", "owner_address", "tax_district", "sale_date"]


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "property_sales")


def filled_sales(sales: DataFrame) -> DataFrame:
    """Sales with missing property addresses filled from the same parcel."""
    return fill_from_peers(sales, "parcel_id", "property_address", "unique_id")


def split_property_address(df: DataFrame) -> DataFrame:
    street, city = split_at_first("property_address", ",")
    return df.withColumns({"property_split_address": street, "property_split_city": city})


def split_owner_address(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "owner_split_address": split_from_right("owner_address", 3),
        "owner_split_city": split_from_right("owner_address", 2),
        "owner_split_state": split_from_right("owner_address", 1),
    })


def sale_address_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property addresses, missing ones filled from another sale of the parcel."""
    return filled_sales(_sales(spark, tables_dir)).select("unique_id", "parcel_id",
                                                           "property_address")


def sale_address_peer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: each sale missing its address with every other sale of its parcel."""
    return peer_candidates(_sales(spark, tables_dir), "parcel_id", "property_address",
                           "unique_id")


def sale_address_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street and city parts of the filled property address."""
    split = split_property_address(filled_sales(_sales(spark, tables_dir)))
    return split.select("unique_id", "property_split_address", "property_split_city")


def owner_address_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street, city and state of the owner address, counted from the right."""
    split = split_owner_address(_sales(spark, tables_dir))
    return split.select("unique_id", "owner_split_address", "owner_split_city",
                        "owner_split_state")


def vacant_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each raw sold-as-vacant value, ascending."""
    return value_counts(_sales(spark, tables_dir), "sold_as_vacant").orderBy(
        "value_count", F.col("sold_as_vacant").asc_nulls_first())


def duplicate_sales(filled: DataFrame) -> DataFrame:
    # Numbering writes its rows to the checkpoint folder, so only the reported columns go in.
    return find_duplicates(filled.select("unique_id", *SALE_KEY), SALE_KEY, "unique_id")


def sale_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy after the first of each sale under the five-column key."""
    return duplicate_sales(filled_sales(_sales(spark, tables_dir))).select(
        "unique_id", "parcel_id", "property_address", "sale_price", "sale_date",
        "legal_reference", "row_num")


def sale_dedupe(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The first recording of each sale, written to a new location."""
    sales = _sales(spark, tables_dir)
    firsts = dedupe_keep_first(filled_sales(sales), SALE_KEY, "unique_id")
    return stage_table(firsts, target or work_dir(spark, "property_sales_deduped"))


def resale_changes(sales: DataFrame) -> DataFrame:
    """Every sale of a parcel that was sold before: days held and change of price since the sale before."""
    resales = with_previous(sales.select("unique_id", "parcel_id", "sale_date", "sale_price"), ["parcel_id"], ["sale_date", "unique_id"], {
        "unique_id": "previous_unique_id", "sale_date": "previous_date", "sale_price": "previous_price"})
    price, previous = F.col("sale_price").cast("double"), F.col("previous_price").cast("double")
    return resales.select(
        "unique_id", "parcel_id", "previous_unique_id", utc_date("sale_date").alias("sale_date"),
        F.date_diff(utc_date("sale_date"), utc_date("previous_date")).alias("days_held"), "previous_price", "sale_price",
        F.try_divide((price - previous) * 100, previous).alias("price_change_pct"))


def parcel_resale_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each resold parcel was held and how its price changed; sales recorded twice count once."""
    return resale_changes(sale_dedupe(spark, tables_dir))


def clean_sales(filled: DataFrame) -> DataFrame:
    """Date only, split addresses, standard flag, columns dropped; addresses must be filled already."""
    cleaned = split_owner_address(split_property_address(filled)).withColumns({
        "sale_date_converted": utc_date("sale_date"),
        "sold_as_vacant": recode_values("sold_as_vacant", VACANT_FLAG_CODES),
    })
    return cleaned.select(
        "unique_id", "parcel_id", "land_use", "sale_date_converted", "sale_price",
        "legal_reference", "sold_as_vacant", "owner_name", "acreage", "land_value",
        "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath",
        "property_split_address", "property_split_city", "owner_split_address",
        "owner_split_city", "owner_split_state")


def property_sales_cleanup(spark: SparkSession, tables_dir: str, target: str | None = None,
                           duplicates_target: str | None = None) -> DataFrame:
    """Cleaned sales table (new location), plus the duplicate report beside it."""
    filled = stage_table(filled_sales(_sales(spark, tables_dir)), work_dir(spark, "property_sales_filled"))
    duplicate_sales(filled).write.mode("overwrite").parquet(
        duplicates_target or work_dir(spark, "property_sales_duplicates"))
    return stage_table(clean_sales(filled), target or work_dir(spark, "property_sales_clean"))


# Reference SQL (DuckDB) for the jobs above.

_FILLED_SQL = """
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM property_sales WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL
  GROUP BY parcel_id
), filled AS (
  SELECT s.* REPLACE (COALESCE(s.property_address, d.donor) AS property_address)
  FROM property_sales s LEFT JOIN donors d ON s.parcel_id = d.parcel_id
)
"""

SALE_ADDRESS_FILL_SQL = _FILLED_SQL + "SELECT unique_id, parcel_id, property_address FROM filled"

SALE_ADDRESS_PEER_PAIRS_SQL = """
SELECT a.unique_id AS a_unique_id, a.parcel_id, b.unique_id AS b_unique_id,
       b.property_address AS b_property_address,
       COALESCE(a.property_address, b.property_address) AS filled_address
FROM property_sales a JOIN property_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

_SPLIT_FIRST = """
CASE WHEN strpos(property_address, ',') > 0
     THEN substr(property_address, 1, strpos(property_address, ',') - 1)
     ELSE property_address END AS property_split_address,
CASE WHEN strpos(property_address, ',') > 0
     THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city
"""

_SPLIT_OWNER = """
NULLIF(string_split(owner_address, ',')[-3], '') AS owner_split_address,
NULLIF(string_split(owner_address, ',')[-2], '') AS owner_split_city,
NULLIF(string_split(owner_address, ',')[-1], '') AS owner_split_state
"""

SALE_ADDRESS_SPLIT_SQL = _FILLED_SQL + f"SELECT unique_id, {_SPLIT_FIRST} FROM filled"

OWNER_ADDRESS_SPLIT_SQL = f"SELECT unique_id, {_SPLIT_OWNER} FROM property_sales"

VACANT_FLAG_COUNTS_SQL = """
SELECT sold_as_vacant, COUNT(sold_as_vacant) AS value_count FROM property_sales GROUP BY sold_as_vacant
"""

_NUMBERED_SQL = _FILLED_SQL + """
, numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                            legal_reference ORDER BY unique_id) AS row_num
  FROM filled
)
"""

SALE_DUPLICATES_SQL = _NUMBERED_SQL + """
SELECT unique_id, parcel_id, property_address, sale_price, sale_date, legal_reference,
       CAST(row_num AS INTEGER) AS row_num
FROM numbered WHERE row_num > 1
"""

SALE_DEDUPE_SQL = _NUMBERED_SQL + """
SELECT unique_id, parcel_id, land_use, property_address, sale_date, sale_price, legal_reference,
       sold_as_vacant, owner_name, owner_address, acreage, tax_district, land_value,
       building_value, total_value, year_built, bedrooms, full_bath, half_bath
FROM numbered WHERE row_num = 1
"""

PARCEL_RESALE_CHANGES_SQL = f"""
WITH sales AS ({SALE_DEDUPE_SQL}),
ordered AS (
  SELECT *, lag(unique_id) OVER w AS previous_unique_id, lag(sale_price) OVER w AS previous_price, lag(sale_date) OVER w AS previous_date
  FROM sales WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id)
)
SELECT unique_id, parcel_id, previous_unique_id, CAST(sale_date AS DATE) AS sale_date,
       CAST(date_diff('day', CAST(previous_date AS DATE), CAST(sale_date AS DATE)) AS INTEGER) AS days_held, previous_price, sale_price,
       (CAST(sale_price AS DOUBLE) - CAST(previous_price AS DOUBLE)) * 100 / NULLIF(CAST(previous_price AS DOUBLE), 0) AS price_change_pct
FROM ordered WHERE previous_unique_id IS NOT NULL
"""

PROPERTY_SALES_CLEANUP_SQL = _FILLED_SQL + f"""
SELECT unique_id, parcel_id, land_use, CAST(sale_date AS DATE) AS sale_date_converted,
       sale_price, legal_reference,
       CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No'
            ELSE sold_as_vacant END AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
       full_bath, half_bath, {_SPLIT_FIRST}, {_SPLIT_OWNER}
FROM filled
"""
