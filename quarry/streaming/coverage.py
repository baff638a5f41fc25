"""Running vaccination coverage kept current as vaccination reports stream in.

Vaccination reports arrive as files in any order; the case panel is static.
Each micro-batch:

1. joins its reports to the case panel and stores the joined rows under its
   epoch (the row-level part of the output, written once);
2. stores per-(location, date) step partials: the batch's contribution to
   that day's running-total step;
3. recomputes the running totals, one row per (location, date), for the
   location buckets the batch touched and overwrites those bucket partitions.

The output joins the stored rows to the current totals, so a late row for an
early date updates every later total of its location while each batch only
rewrites the small per-day totals, never the row-level history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import percentage
from quarry.plans.panels import COVERAGE_COLUMNS, join_panels
from quarry.sources.schemas import VACCINATION_REPORTS
from quarry.sources.tables import read_declared, read_if_exists
from quarry.streaming.epochs import read_epochs, run_to_end, write_epoch

DEFAULT_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("location"), F.lit(buckets)).cast("int")


def coverage_batch(cases: DataFrame, store: str, buckets: int = DEFAULT_BUCKETS):
    """The ``foreachBatch`` function: store rows and steps, refresh touched totals."""
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        joined = join_panels(cases, batch).withColumn("bucket", _bucket(buckets))
        write_epoch(joined, f"{store}/joined", epoch)
        rows = read_epochs(spark, f"{store}/joined", up_to=epoch).where(F.col("epoch") == epoch)
        steps = rows.groupBy("bucket", "location", "date").agg(
            F.sum("new_vaccinations").alias("step"))
        write_epoch(steps, f"{store}/steps", epoch)
        # At most ``buckets`` small integers reach the driver.
        touched = [r.bucket for r in steps.select("bucket").distinct().collect()]
        if not touched:
            return
        days = (read_epochs(spark, f"{store}/steps", up_to=epoch)
                .where(F.col("bucket").isin(touched))
                .groupBy("bucket", "location", "date").agg(F.sum("step").alias("step")))
        window = (Window.partitionBy("location").orderBy("date")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        totals = days.select("bucket", "location", "date",
                             F.sum("step").over(window).alias("rolling_people_vaccinated"))
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("bucket").parquet(f"{store}/totals"))
    return process


def start_coverage_stream(spark: SparkSession, landing_dir: str, tables_dir: str, store: str,
                          checkpoint: str, files_per_batch: int = 1, available_now: bool = True,
                          processing_time: str | None = None):
    """Start the stream over report files landing in ``landing_dir``."""
    cases = read_declared(spark, tables_dir, "case_reports")
    reports = (spark.readStream.schema(VACCINATION_REPORTS)
                    .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    writer = (reports.writeStream.foreachBatch(coverage_batch(cases, store))
                     .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def coverage_table(spark: SparkSession, store: str) -> DataFrame:
    """Current coverage: every stored joined row with its location's running total."""
    rows = read_epochs(spark, f"{store}/joined")
    totals = read_if_exists(spark, f"{store}/totals")
    if rows is None or totals is None:
        return spark.createDataFrame([], "continent string, location string, date date, "
                                         "population bigint, new_vaccinations bigint, "
                                         "rolling_people_vaccinated bigint, "
                                         "percent_population_vaccinated double")
    current = rows.drop("epoch").join(totals.select("location", "date", "rolling_people_vaccinated"),
                                      ["location", "date"], "left")
    return current.select(
        *COVERAGE_COLUMNS[:-1],
        percentage("rolling_people_vaccinated", "population").alias("percent_population_vaccinated"))


def run_coverage_stream(spark: SparkSession, landing_dir: str, tables_dir: str, store: str,
                        checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Process every landed file now (resuming from the checkpoint) and return the table."""
    run_to_end(start_coverage_stream(spark, landing_dir, tables_dir, store, checkpoint,
                                     files_per_batch))
    return coverage_table(spark, store)
