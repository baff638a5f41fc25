"""Web tables: fetch pages, extract the first HTML table of each, name the
cells by their headers, export CSV, and list pages that cannot be used.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import trim_whitespace
from quarry.operators.reshape import columns_by_header
from quarry.session import session_setting, work_dir
from quarry.sources.fetch import fetch_urls
from quarry.sources.html import (HEADER_ROW, NO_TABLE_ROW, ROWS_AT_ONCE, element_text, table_rows,
                                 table_status)
from quarry.sources.tables import read_declared, stage_table

# Elements whose text the element-text job extracts.
TEXT_TAGS = ["li", "h1"]

# Rows of one exported CSV file, about.
ROWS_PER_FILE = 100_000


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, tables_dir, "fetched_pages")


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Rows plus per-page marker rows of the usable pages, parsed once and stored."""
    spark = pages.sparkSession
    return stage_table(table_rows(usable_pages(pages), markers=True), work_dir(spark, "web_table_rows"))


def rows_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("row_no") > HEADER_ROW)


def extracted_rows(pages: DataFrame) -> DataFrame:
    """First-table rows of the usable pages, parsed once and stored."""
    return rows_of(parsed_pages(pages))


def _csv_line(fields: Column) -> Column:
    """All fields quoted, inner quotes doubled, nothing trimmed."""
    quoted = F.transform(fields, lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")


def export_table_csv(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write non-ragged rows as CSV files that start with the headers exactly as the pages have them.

    Pages with the same headers share files, about ``rows_per_file`` rows in each:
    ``csv/table=<headers' digest>/part=<n>/``. A page's own header line has no room for keys, so the Parquet
    table ``keys`` beside the files says which page and row each record is. All header lists are written by
    one job, and none of them reaches the driver.
    """
    lines = rows.where(~F.col("ragged")).select(
        "page_id", "row_no", _csv_line(F.col("headers")).alias("header"), _csv_line(F.col("cells")).alias("line"))
    # The letter keeps folder names from being read back as numbers.
    named = lines.withColumn("table", F.concat(F.lit("t"), F.md5("header")))
    # Most tables fit in one file; those that do not are few enough to be sent to every task.
    sizes = named.groupBy("table").agg(F.ceil(F.count("*") / rows_per_file).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1))).cast("int")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_file))
    parted = named.join(F.broadcast(sizes), "table", "left").withColumn("part", part).repartition(tasks, "table", "part")
    # A window group is one file, so its size is bounded.
    in_file = Window.partitionBy("table", "part").orderBy("page_id", "row_no", "line")
    placed = stage_table(parted.withColumn("record_no", F.row_number().over(in_file)), f"{folder}/numbered")
    placed.select("table", "part", "record_no", "page_id", "row_no").write.mode("overwrite").parquet(f"{folder}/keys")
    first = F.when(F.col("record_no") == 1, F.concat("header", F.lit("\n"), "line")).otherwise(F.col("line"))
    (placed.sortWithinPartitions("table", "part", "record_no").select("table", "part", first.alias("value"))
           .write.mode("overwrite").partitionBy("table", "part").text(f"{folder}/csv"))


def _csv_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for text, table, part in batch.itertuples(index=False, name=None):
            records = enumerate(csv.reader(io.StringIO(text, newline=""), strict=True))
            next(records)  # the header line
            while some := list(islice(records, ROWS_AT_ONCE)):
                numbers, cells = zip(*some)
                yield pd.DataFrame({"table": table, "part": part, "record_no": numbers, "cells": cells})


def read_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported CSV files back as (page_id, row_no, cells), all text."""
    keys = spark.read.parquet(f"{folder}/keys")
    if keys.isEmpty():
        return spark.createDataFrame([], "page_id bigint, row_no int, cells array<string>")
    files = spark.read.text(f"{folder}/csv", wholetext=True).select("value", "table", "part")
    records = files.mapInPandas(_csv_records, "table string, part int, record_no int, cells array<string>")
    return records.join(keys, ["table", "part", "record_no"]).select("page_id", "row_no", "cells")


def web_table_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-table rows of every fetched page, exported as CSV with side tables.

    Writes the non-ragged rows as CSV, the ragged rows to their own table and
    the ids of usable pages without a table to another; returns all rows.
    """
    target = out_dir or work_dir(spark, "web_table_export")
    parsed = parsed_pages(_pages(spark, tables_dir))
    rows = rows_of(parsed)
    export_table_csv(rows, f"{target}/tables")
    rows.where(F.col("ragged")).write.mode("overwrite").parquet(f"{target}/ragged_rows")
    no_table = parsed.where(F.col("row_no") == NO_TABLE_ROW).select("page_id")
    no_table.write.mode("overwrite").parquet(f"{target}/pages_without_table")
    return rows


def web_table_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the non-ragged table rows as CSV and read them back unchanged."""
    rows = extracted_rows(_pages(spark, tables_dir))
    folder = work_dir(spark, "web_table_csv")
    export_table_csv(rows, folder)
    return read_table_csv(spark, folder)


def table_cells(rows: DataFrame) -> DataFrame:
    """One row per cell, named by the header at its position (NULL beyond them)."""
    cells = rows.select("page_id", "row_no", "headers",
                        F.posexplode("cells").alias("pos", "value"))
    return cells.select("page_id", "row_no", (F.col("pos") + 1).cast("int").alias("column_no"),
                        F.get("headers", F.col("pos")).alias("header"), "value")


def web_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted table cell with its header, across all pages."""
    return table_cells(table_rows(usable_pages(_pages(spark, tables_dir))))


# Column of the company table -> header of the page tables.
COMPANY_HEADERS = {"position": "Position", "company": "Company", "sector": "Sector", "turnover_m": "Turnover (m)",
                   "change_pct": "Change", "staff": "Staff", "base_city": "Base city"}

# Its numbers: type, and what may stand behind the digits.
COMPANY_NUMBERS = {"position": ("bigint", ""), "turnover_m": ("double", r"(\.[0-9]+)?"),
                   "change_pct": ("double", r"(\.[0-9]+)?"), "staff": ("bigint", "")}

# The JVM only interprets methods with more bytes. All columns of the company table in one method exceed that, so Spark
# is told to split them.
COMPILED_BYTES = 8_000


def company_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed company table of extracted table rows, and the cells that should be numbers but are not.

    Only complete rows of tables with the header ``Company`` count. Footnote marks and outer white space go;
    what is then empty is NULL. Commas may group digits, and a change may end in ``%``. The second table has
    ``page_id``, ``row_no``, ``column_name`` and ``value``.
    """
    complete = rows.where(~F.col("ragged") & F.array_contains("headers", COMPANY_HEADERS["company"]))
    found = columns_by_header(complete, COMPANY_HEADERS, keep=["page_id", "row_no"])
    text = found.withColumns({name: F.nullif(trim_whitespace(F.regexp_replace(name, r"\[[0-9]+\]", "")), F.lit(""))
                              for name in COMPANY_HEADERS})
    numbers = {}
    for name, (kind, tail) in COMPANY_NUMBERS.items():
        digits = F.replace(name, F.lit(","), F.lit(""))
        if name == "change_pct":
            digits = F.regexp_replace(digits, "%$", "")
        numbers[name] = F.when(F.regexp_like(digits, F.lit(f"^[+-]?[0-9]+{tail}\\z")), digits.try_cast(kind))
    unreadable = F.filter(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), number.isNull().alias("bad"))
        for name, number in numbers.items()]), lambda cell: cell["bad"] & cell["value"].isNotNull())
    rejected = text.select("page_id", "row_no", F.explode(unreadable).alias("cell")).select(
        "page_id", "row_no", "cell.column_name", "cell.value")
    return text.withColumns(numbers), rejected


def company_table_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed table from the company tables of all fetched pages, with a quarantine for unreadable numbers."""
    target = out_dir or work_dir(spark, "company_table")
    companies, rejected = company_rows(extracted_rows(_pages(spark, tables_dir)))
    with session_setting(spark, "spark.sql.codegen.hugeMethodLimit", COMPILED_BYTES):
        stage_table(rejected, f"{target}/unreadable_cells")
        return stage_table(companies, f"{target}/companies")


def web_element_text(spark: SparkSession, tables_dir: str, tags: list[str] | None = None) -> DataFrame:
    """Text of every list item and top heading of each usable page."""
    return element_text(usable_pages(_pages(spark, tables_dir)), tags or TEXT_TAGS)


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot feed the table export, with the first reason that applies."""
    failed = ((F.col("http_status").isNull()) | (F.col("http_status") != 200) | F.col("html").isNull())
    status = table_status(usable_pages(pages))
    # The flag is computed before the join, which then carries no page text.
    marked = pages.select("page_id", "url", "http_status", failed.alias("failed")).join(status, "page_id", "left")
    reason = F.when(F.col("failed"), F.lit("fetch_failed")).when(~F.col("has_table"), F.lit("no_table"))
    return marked.select("page_id", "url", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def web_fetch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages that cannot feed the table export, with the reason."""
    return quarantine_pages(_pages(spark, tables_dir))


def fetch_pages(urls: DataFrame, transport, partitions: int | None = None) -> DataFrame:
    """Download each listed URL and land status, content type and HTML."""
    landed = fetch_urls(urls, transport, keep=["page_id"], partitions=partitions)
    return landed.select("page_id", "url", "fetched_at", "http_status", "content_type",
                         F.col("body").alias("html"), "error")

