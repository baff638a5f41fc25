"""Contact-list cleanup: from a spreadsheet call list to a callable list.

Steps, in order: drop exact repeats (keeping the first sheet row), drop the
unused column, strip junk from last names, normalize phones, split addresses,
standardize yes/no flags, blank out missing text, remove opt-outs and rows
without a phone, and renumber the survivors in sheet order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (normalize_phone, replace_substrings, split_to_columns,
                                   strip_characters)
from quarry.operators.cleaning import distinct_rows_keep_first, fill_missing_text, renumber_rows
from quarry.session import work_dir
from quarry.sources.schemas import CONTACT_LIST
from quarry.sources.tables import read_declared, stage_table
from quarry.sources.workbooks import read_workbooks

LAST_NAME_JUNK = "123./_"  # characters stripped from both ends of last names

# Flag rewrites, applied as substring replacements in this order.
FLAG_REPLACEMENTS = [("No", "N"), ("Yes", "Y")]

CLEAN_COLUMNS = ["row_index", "customer_id", "first_name", "last_name", "phone_number",
                 "address", "street_address", "state", "zip_code", "paying_customer",
                 "do_not_contact"]


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "contact_list")


def split_address(df: DataFrame) -> DataFrame:
    street, state, zip_code = split_to_columns("address", ",", 3)
    return df.withColumns({"street_address": street, "state": state, "zip_code": zip_code})


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """The whole cleanup over a contact-list frame (with ``row_no`` for order)."""
    unique = distinct_rows_keep_first(contacts, "row_no").drop("not_useful_column")
    tidy = split_address(unique).withColumns({
        "last_name": strip_characters("last_name", LAST_NAME_JUNK),
        "phone_number": normalize_phone("phone_number"),
        "paying_customer": replace_substrings("paying_customer", FLAG_REPLACEMENTS),
        "do_not_contact": replace_substrings("do_not_contact", FLAG_REPLACEMENTS),
    })
    filled = fill_missing_text(tidy)
    filled = filled.withColumn("paying_customer",
                               replace_substrings("paying_customer", [("N/a", "")]))
    callable_rows = filled.where((F.col("do_not_contact") != "Y") & (F.col("phone_number") != ""))
    return renumber_rows(callable_rows, ["row_no"]).select(*CLEAN_COLUMNS)


def contact_list_cleanup(spark: SparkSession, workbook_dir: str, target: str | None = None) -> DataFrame:
    """Read the call list from its workbooks, clean it and write the result."""
    contacts = read_workbooks(spark, workbook_dir, CONTACT_LIST)
    return stage_table(clean_contacts(contacts), target or work_dir(spark, "contact_list_clean"))


def contact_workbook_load(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Every data row of every call-list workbook, typed by the declared schema."""
    return read_workbooks(spark, workbook_dir, CONTACT_LIST)


def contact_phone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone number rewritten as ddd-ddd-rest."""
    return _contacts(spark, tables_dir).select(
        "row_no", normalize_phone("phone_number").alias("phone_number"))


def contact_address_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street, state and zip of each address, split at the first two commas."""
    return split_address(_contacts(spark, tables_dir)).select(
        "row_no", "street_address", "state", "zip_code")


def contact_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per set of rows equal in all columns but row_no: the first."""
    return distinct_rows_keep_first(_contacts(spark, tables_dir), "row_no")


def contact_renumber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated list with gap-free zero-based row numbers in sheet order."""
    unique = distinct_rows_keep_first(_contacts(spark, tables_dir), "row_no")
    return renumber_rows(unique, ["row_no"])


def flag_counts(contacts: DataFrame) -> DataFrame:
    """How many rows hold each value of the two flags, exactly as stored; NULL is a value too."""
    flags = [F.struct(F.lit(c).alias("flag"), F.col(c).alias("value"))
             for c in ("paying_customer", "do_not_contact")]
    return contacts.select(F.inline(F.array(*flags))).groupBy("flag", "value").agg(
        F.count(F.lit(1)).alias("value_count"))


def contact_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of both yes/no flags with their frequency, to check before they are standardized."""
    return flag_counts(_contacts(spark, tables_dir))


# Reference SQL (DuckDB).

CONTACT_FLAG_AUDIT_SQL = """
SELECT 'paying_customer' AS flag, paying_customer AS value, COUNT(*) AS value_count
FROM contact_list GROUP BY paying_customer
UNION ALL
SELECT 'do_not_contact', do_not_contact, COUNT(*) FROM contact_list GROUP BY do_not_contact
"""

_PHONE_SQL = r"""
trim(regexp_replace(
  substr(regexp_replace(COALESCE(phone_number, 'nan'), '[^A-Za-z0-9]', '', 'g'), 1, 3) || '-' ||
  substr(regexp_replace(COALESCE(phone_number, 'nan'), '[^A-Za-z0-9]', '', 'g'), 4, 3) || '-' ||
  substr(regexp_replace(COALESCE(phone_number, 'nan'), '[^A-Za-z0-9]', '', 'g'), 7),
  '[^0-9-]', '', 'g'), '-')
"""

_SPLIT_SQL = """
string_split(address, ',')[1] AS street_address,
string_split(address, ',')[2] AS state,
CASE WHEN len(string_split(address, ',')) >= 3
     THEN array_to_string(string_split(address, ',')[3:], ',') END AS zip_code
"""

CONTACT_PHONE_NORMALIZE_SQL = f"SELECT row_no, {_PHONE_SQL} AS phone_number FROM contact_list"

CONTACT_ADDRESS_SPLIT_SQL = f"SELECT row_no, {_SPLIT_SQL} FROM contact_list"

CONTACT_EXACT_DUPLICATES_SQL = """
SELECT MIN(row_no) AS row_no, customer_id, first_name, last_name, phone_number, address,
       paying_customer, do_not_contact, not_useful_column
FROM contact_list
GROUP BY customer_id, first_name, last_name, phone_number, address, paying_customer,
         do_not_contact, not_useful_column
"""

CONTACT_RENUMBER_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY row_no) - 1 AS row_index, *
FROM ({CONTACT_EXACT_DUPLICATES_SQL})
"""

CONTACT_LIST_CLEANUP_SQL = f"""
WITH d AS ({CONTACT_EXACT_DUPLICATES_SQL}),
s AS (
  SELECT row_no, customer_id, first_name,
         trim(last_name, '123./_') AS last_name,
         {_PHONE_SQL} AS phone_number, address, {_SPLIT_SQL},
         replace(replace(paying_customer, 'No', 'N'), 'Yes', 'Y') AS paying_customer,
         replace(replace(do_not_contact, 'No', 'N'), 'Yes', 'Y') AS do_not_contact
  FROM d
),
f AS (
  SELECT row_no, customer_id, COALESCE(first_name, '') AS first_name,
         COALESCE(last_name, '') AS last_name, COALESCE(phone_number, '') AS phone_number,
         COALESCE(address, '') AS address, COALESCE(street_address, '') AS street_address,
         COALESCE(state, '') AS state, COALESCE(zip_code, '') AS zip_code,
         replace(COALESCE(paying_customer, ''), 'N/a', '') AS paying_customer,
         COALESCE(do_not_contact, '') AS do_not_contact
  FROM s
)
SELECT ROW_NUMBER() OVER (ORDER BY row_no) - 1 AS row_index, customer_id, first_name, last_name,
       phone_number, address, street_address, state, zip_code, paying_customer, do_not_contact
FROM f WHERE do_not_contact <> 'Y' AND phone_number <> ''
"""
