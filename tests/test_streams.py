"""Streams end equal to the batch jobs, across a stop and restart."""

import os

from pyspark.sql import functions as F

from quarry.plans import panels
from quarry.streaming import coverage, feed
from tests.compare import assert_frames_close as _same


def test_coverage_stream_equals_batch_after_restart(spark, tables, tmp_path):
    landing, store, ckpt = (str(tmp_path / n) for n in ("landing", "store", "ckpt"))
    reports = spark.read.parquet(f"{tables}/vaccination_reports.parquet")
    # Later dates land first, so earlier dates arrive late and must update later totals.
    late = F.col("date") < F.lit("2021-01-01")
    for part in (reports.where(~late), reports.where(late)):
        part.repartition(2).write.mode("append").parquet(landing)
        coverage.run_coverage_stream(spark, landing, tables, store, ckpt)
    # A third run over the same files adds nothing.
    coverage.run_coverage_stream(spark, landing, tables, store, ckpt)
    _same(coverage.coverage_table(spark, store), panels.vaccination_running_coverage(spark, tables))


def test_late_batches_read_no_more_than_early_ones(spark, tmp_path, monkeypatch):
    # Twelve made-up days of the feed, a file and so a batch for each, with two polls an hour.
    landing, store, ckpt = (str(tmp_path / n) for n in ("landing", "store", "ckpt"))
    for day in range(12):
        spark.range(48, numPartitions=1).select(
            (F.col("id") + 48 * day).alias("response_id"), (F.col("id") + 500 * day).alias("poll_no"), F.lit(1).alias("page_start"),
            F.timestamp_seconds(86400 * (20000 + day) + 1800 * F.col("id")).alias("requested_at"),
            F.timestamp_seconds(86400 * (20000 + day) + 1800 * F.col("id")).alias("landed_at"), F.lit(200).alias("http_status"),
            F.lit(None).cast("string").alias("error"), F.lit('{"data": [{"name": "A", "quote": {"USD": {"price": 2}}}]}').alias("body")
        ).write.parquet(os.path.join(landing, f"day-{day:02d}"))
    files, read = [], feed.read_epochs

    def counted(session, table, **limits):
        files[-1] += sum(name.endswith(".parquet") for _, _, names in os.walk(table) for name in names)
        return read(session, table, **limits)

    process = feed.feed_batch(store)

    def batch(rows, epoch):
        files.append(0)
        process(rows, epoch)

    monkeypatch.setattr(feed, "read_epochs", counted)
    monkeypatch.setattr(feed, "feed_batch", lambda _: batch)
    feed.run_feed_stream(spark, landing, store, ckpt)
    assert len(files) == 12 and max(files[6:]) <= max(files[1:6])
    monkeypatch.setattr(feed, "read_epochs", read)
    feed.close_last_hours(spark, store)
    assert feed.closed_bars(spark, store).count() == 12 * 24


def test_the_bodies_of_one_file_are_decoded_by_many_tasks(spark, tmp_path):
    # Forty made-up responses in a single partition, as a landed file gives them.
    at = F.timestamp_seconds(F.lit(1_700_000_000) + 60 * F.col("id"))
    landed = spark.range(40, numPartitions=1).select(
        F.col("id").alias("response_id"), F.col("id").alias("poll_no"), F.lit(1).alias("page_start"), at.alias("requested_at"),
        at.alias("landed_at"), F.lit(200).alias("http_status"), F.lit(None).cast("string").alias("error"),
        F.lit('{"data": [{"name": "A", "quote": {"USD": {"price": 2}}}]}').alias("body"))
    feed.feed_batch(str(tmp_path))(landed, 0)
    assert feed.history_table(spark, str(tmp_path)).count() == 40
    assert len(list(tmp_path.glob("history/epoch=0/part-*"))) > 1


def test_bodies_are_decoded_by_many_tasks_when_most_partitions_are_empty(spark, tmp_path):
    # Forty made-up responses in the first of 32 partitions, as a landed file with a single row group gives them.
    at = F.timestamp_seconds(F.lit(1_700_000_000) + 60 * F.col("id"))
    landed = spark.range(0, 3200, numPartitions=32).where("id < 40").select(
        F.col("id").alias("response_id"), F.col("id").alias("poll_no"), F.lit(1).alias("page_start"), at.alias("requested_at"),
        at.alias("landed_at"), F.lit(200).alias("http_status"), F.lit(None).cast("string").alias("error"),
        F.lit('{"data": [{"name": "A", "quote": {"USD": {"price": 2}}}]}').alias("body"))
    feed.feed_batch(str(tmp_path))(landed, 0)
    assert feed.history_table(spark, str(tmp_path)).count() == 40
    assert len(list(tmp_path.glob("history/epoch=0/part-*"))) > 1
