"""Price-feed streams: history, running means and hourly price bars.

Landed responses arrive as files in landed order. Each micro-batch:

1. applies the transport / status / body rules and sends rejects to a
   quarantine table;
2. keeps, per (poll_no, page_start), the earliest-landed usable response of
   the batch, unless an earlier epoch already accepted one for that key
   (those become ``duplicate`` rejects);
3. appends the accepted responses' flattened rows to the history table;
4. stores one mergeable partial table per (name, hour): sums and counts of
   the six percent changes and open/high/low/close candidates.

All writes are per epoch in overwrite mode, so a restart that replays an
epoch neither loses nor repeats rows. Means and bars are merges of the
partials, so they never rescan the history.

Accepted keys lie in folders by poll number and partials in folders by day. A
batch reads only the folders that its own rows or its closing hours fall in,
so batches stay as fast as the feed grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.quotes import CHANGE_COLUMNS, earliest_responses, first_rejection, flatten_responses, same_request
from quarry.sources.schemas import QUOTE_POLLS
from quarry.sources.tables import read_if_exists
from quarry.streaming.epochs import read_epochs, read_groups, run_to_end, write_epoch, write_epoch_by

HISTORY_STREAM_COLUMNS = ["response_id", "poll_no", "page_start", "position", "snapshot_time",
                          "name", "symbol", "rank", "quote_usd_price"] + CHANGE_COLUMNS

# Responses may land this long after they were requested and still count in the bars.
BAR_LATENESS_SECONDS = 2 * 3600

BAR_COLUMNS = "name string, hour_start timestamp, open double, high double, low double, close double, samples long"

# Polls whose accepted keys share a folder.
POLLS_PER_FOLDER = 500

_DAY = 86_400_000_000  # microseconds


def feed_batch(store: str):
    """The ``foreachBatch`` function maintaining every feed table under ``store``."""
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # The batch feeds several writes; keep it (and its flattened rows) in memory
        # for the duration of the epoch. Lost blocks are recomputed from the files.
        # A landed file is often read by one task, even if Spark plans more for its size, but its bodies are decoded by all.
        checked = batch.repartition(spark.sparkContext.defaultParallelism).withColumn("reason", first_rejection()).persist()
        try:
            usable = checked.where(F.col("reason").isNull())
            earliest = earliest_responses(usable)
            winners = usable.join(earliest, same_request() & (F.col("response_id") == F.col("winner")), "left_semi")
            polls = F.coalesce(F.floor(F.col("poll_no") / POLLS_PER_FOLDER), F.lit(-1))
            folders = [number for number, in usable.select(polls).distinct().collect()]
            seen = read_groups(spark, f"{store}/keys", "polls", folders, before=epoch)
            if seen is not None:
                keys = seen.select(F.col("poll_no").alias("of_poll"), F.col("page_start").alias("of_page"))
                winners = winners.join(keys, same_request(), "left_anti")
            accepted = winners.select(*batch.columns).persist()
            rejected = (checked.where(F.col("reason").isNotNull())
                        .unionByName(usable.join(accepted.select("response_id"), "response_id",
                                                 "left_anti")
                                     .withColumn("reason", F.lit("duplicate"))))
            write_epoch(rejected, f"{store}/quarantine", epoch)
            write_epoch_by(accepted.select("poll_no", "page_start", "response_id", polls.alias("polls")), "polls", f"{store}/keys", epoch)
            rows = flatten_responses(accepted).select(*HISTORY_STREAM_COLUMNS).persist()
            write_epoch(rows, f"{store}/history", epoch)
            day = F.floor(F.unix_micros("hour_start") / _DAY)
            write_epoch_by(hour_partials(rows).withColumn("day", day), "day", f"{store}/partials", epoch)
            emit_closed_hours(spark, store, epoch, rows.agg(F.max(F.unix_micros("snapshot_time"))).first()[0])
            rows.unpersist()
            accepted.unpersist()
        finally:
            checked.unpersist()
    return process


def hour_partials(rows: DataFrame) -> DataFrame:
    """Per (name, UTC hour) of one epoch: change sums and counts, and bar candidates.

    One small table serves both merges: means sum the change sums and counts
    over all hours of a name; bars combine the candidates of an hour.
    """
    # UTC hour from epoch seconds, so the bars do not depend on the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("snapshot_time") / F.lit(3600)) * F.lit(3600))
    order = F.struct("snapshot_time", "response_id")
    sums = []
    for c in CHANGE_COLUMNS:
        sums += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    return (rows.withColumn("hour_start", hour).groupBy("name", "hour_start")
                .agg(*sums,
                     F.min_by("quote_usd_price", order).alias("open"), F.min(order).alias("open_key"),
                     F.max_by("quote_usd_price", order).alias("close"), F.max(order).alias("close_key"),
                     F.max("quote_usd_price").alias("high"), F.min("quote_usd_price").alias("low"),
                     F.count(F.lit(1)).alias("samples")))


def merge_means(partials: DataFrame) -> DataFrame:
    """Means of the six changes per name from stored partial sums and counts."""
    return partials.groupBy("name").agg(
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(c) for c in CHANGE_COLUMNS])


def merge_bars(partials: DataFrame) -> DataFrame:
    """Hourly open/high/low/close per name from stored partial bars."""
    return (partials.groupBy("name", "hour_start")
                    .agg(F.min_by("open", "open_key").alias("open"), F.max("high").alias("high"),
                         F.min("low").alias("low"), F.max_by("close", "close_key").alias("close"),
                         F.sum("samples").alias("samples"))
                    .select("name", "hour_start", "open", "high", "low", "close", "samples"))


def emit_closed_hours(spark: SparkSession, store: str, epoch: int, latest: int | None) -> None:
    """Append the bars of hours that closed during this epoch, each hour once.

    An hour closes when it ends at or before the watermark (latest snapshot
    time seen minus the allowed lateness; ``latest`` is that of this epoch, in
    microseconds). Hours between the previous and the new watermark are merged
    from their partials and written under this epoch; a replayed epoch rewrites
    the same folder.
    """
    earlier = read_if_exists(spark, f"{store}/latest/epoch={epoch - 1}")
    before = None if earlier is None else earlier.first()[0]
    now = max((time for time in (before, latest) if time is not None), default=None)
    write_epoch(spark.createDataFrame([(now,)], "latest long").coalesce(1), f"{store}/latest", epoch)
    partials = None
    if before is None and now is not None:
        partials = read_epochs(spark, f"{store}/partials", up_to=epoch)
    elif now != before:
        days = range((before - _OPEN) // _DAY, (now - _OPEN) // _DAY + 1)
        partials = read_groups(spark, f"{store}/partials", "day", days, up_to=epoch)
    closing = _last_change().between(F.lit(before or 0) + 1, F.lit(now or 0))
    closed = spark.createDataFrame([], BAR_COLUMNS) if partials is None else merge_bars(partials.where(closing))
    write_epoch(closed, f"{store}/closed_bars", epoch)


def close_last_hours(spark: SparkSession, store: str) -> None:
    """Emit the hours that are still open, once the feed has ended.

    They are written as the epoch to come. Should the feed go on after all, its next epoch replaces them, and each
    of these hours is emitted again when it closes.
    """
    seen = read_epochs(spark, f"{store}/latest")
    if seen is None:
        return
    now, epoch = seen.agg(F.max("latest"), F.max("epoch")).first()
    if now is not None:
        write_epoch(merge_bars(read_epochs(spark, f"{store}/partials").where(_last_change() > now)), f"{store}/closed_bars", epoch + 1)


# How long after its start an hour can change, in microseconds; epoch time is never ambiguous at a clock change.
_OPEN = (3600 + BAR_LATENESS_SECONDS) * 1_000_000


def _last_change() -> Column:
    return F.unix_micros("hour_start") + _OPEN


def closed_bars(spark: SparkSession, store: str) -> DataFrame:
    """Bars emitted so far for hours that can no longer change."""
    emitted = read_epochs(spark, f"{store}/closed_bars")
    if emitted is None:
        return spark.createDataFrame([], BAR_COLUMNS)
    return emitted.drop("epoch")


def start_feed_stream(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True,
                      processing_time: str | None = None):
    """Start the feed stream over response files landing in ``landing_dir``."""
    polls = (spark.readStream.schema(QUOTE_POLLS).option("maxFilesPerTrigger", files_per_batch)
                  .option("recursiveFileLookup", "true").parquet(landing_dir))
    writer = polls.writeStream.foreachBatch(feed_batch(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def run_feed_stream(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                    files_per_batch: int = 1) -> None:
    """Process every landed file now, resuming from the checkpoint."""
    run_to_end(start_feed_stream(spark, landing_dir, store, checkpoint, files_per_batch))


def history_table(spark: SparkSession, store: str) -> DataFrame:
    return read_epochs(spark, f"{store}/history").select(*HISTORY_STREAM_COLUMNS)


def running_means(spark: SparkSession, store: str) -> DataFrame:
    partials = read_epochs(spark, f"{store}/partials")
    return merge_means(hour_partials(history_table(spark, store)) if partials is None else partials)
