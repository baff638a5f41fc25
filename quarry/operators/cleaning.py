"""Record cleaning: peer fill, duplicate detection and removal, row numbering.

Two scale rules shape these operators:

* Nothing ranks rows with a window over a raw grouping key. A key that holds
  a third of the table would become one task. Ordinals are computed from a
  range-partitioned, reliably checkpointed copy instead (see
  ``ordinal_within_groups``), which splits a hot key over many partitions.
* "Keep the first row of each group" is a ``min_by`` aggregation, which
  combines map-side; it never gathers a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import quote_name

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(quote_name(n)) for n in names]


def fill_from_peers(df: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """Fill NULL ``value`` from another row with the same ``key``.

    The donor is the row with the lowest ``order_by`` among rows of the key
    whose value is not NULL. NULL keys match nothing. Donors are reduced to
    one row per key first, so the join is many-to-one and never multiplies
    rows, however many peers a key has.
    """
    donors = (df.where(F.col(quote_name(key)).isNotNull() & F.col(quote_name(value)).isNotNull())
                .groupBy(quote_name(key))
                .agg(F.min_by(quote_name(value), quote_name(order_by)).alias("__donor")))
    joined = df.join(donors, key, "left")
    filled = F.coalesce(F.col(quote_name(value)), F.col("__donor")).alias(value)
    return joined.select(*[filled if c == value else F.col(quote_name(c)) for c in df.columns])


def peer_candidates(df: DataFrame, key: str, value: str, row_id: str) -> DataFrame:
    """For each row whose ``value`` is NULL, every other row with the same key.

    Returns ``(a_<id>, <key>, b_<id>, b_<value>, filled_<value>)``. The output
    grows with the answer itself: one row per (missing row, peer) pair.
    """
    a = df.where(F.col(quote_name(value)).isNull() & F.col(quote_name(key)).isNotNull()).select(
        F.col(quote_name(row_id)).alias("a_id"), F.col(quote_name(key)).alias("a_key"),
        F.col(quote_name(value)).alias("a_value"))
    b = df.where(F.col(quote_name(key)).isNotNull()).select(
        F.col(quote_name(row_id)).alias("b_id"), F.col(quote_name(key)).alias("b_key"),
        F.col(quote_name(value)).alias("b_value"))
    pairs = a.join(b, (F.col("a_key") == F.col("b_key")) & (F.col("a_id") != F.col("b_id")))
    return pairs.select(F.col("a_id").alias(f"a_{row_id}"), F.col("a_key").alias(key),
                        F.col("b_id").alias(f"b_{row_id}"), F.col("b_value").alias(f"b_{value}"),
                        F.coalesce("a_value", "b_value").alias("filled_address"))


def ordinal_within_groups(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                          out: str, start: int = 1) -> DataFrame:
    """Number rows 0/1, 2, ... within each group of ``keys`` by ``order_by``.

    ``order_by`` must make the order total (include a unique column). NULL
    keys form groups like any value. With no keys this numbers the whole
    table without gaps.

    Plan: range-partition on (keys, order) and sort within partitions, so a
    huge group spans many partitions; checkpoint reliably so partition
    membership and row order are fixed; read each row's partition and local
    position from ``monotonically_increasing_id``; count rows per
    (partition, group), a table no larger than groups + partitions; prefix-sum
    those counts per group across partitions; join back on (partition, group).
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = list(keys) + list(order_by)
    laid_out = (df.repartitionByRange(parts, *_cols(sort_cols))
                  .sortWithinPartitions(*_cols(sort_cols)))
    pinned = laid_out.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = (pinned.withColumn("__ord_mid", mid)
                    .withColumn("__ord_part", F.shiftright("__ord_mid", _POSITION_BITS))
                    .withColumn("__ord_pos", F.col("__ord_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    spans = tagged.groupBy("__ord_part", *_cols(keys)).agg(
        F.count(F.lit(1)).alias("__ord_n"), F.min("__ord_pos").alias("__ord_first"))
    earlier = Window.partitionBy(*_cols(keys)).orderBy("__ord_part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("__ord_before", F.coalesce(F.sum("__ord_n").over(earlier), F.lit(0)))
    spans = spans.select(F.col("__ord_part").alias("__span_part"),
                         *[F.col(quote_name(k)).alias(f"__span_{i}") for i, k in enumerate(keys)],
                         "__ord_first", "__ord_before")
    cond = F.col("__ord_part") == F.col("__span_part")
    for i, k in enumerate(keys):
        cond = cond & F.col(quote_name(k)).eqNullSafe(F.col(f"__span_{i}"))
    joined = tagged.join(spans, cond, "inner")
    number = (F.col("__ord_pos") - F.col("__ord_first") + F.col("__ord_before") + F.lit(start)).cast("bigint")
    return joined.select(*[F.col(quote_name(c)) for c in df.columns], number.alias(out))


def renumber_rows(df: DataFrame, order_by: Sequence[str], out: str = "row_index") -> DataFrame:
    """Gap-free, zero-based row numbers in ``order_by`` order (first column)."""
    numbered = ordinal_within_groups(df, [], order_by, out, start=0)
    return numbered.select(out, *[quote_name(c) for c in df.columns])


def with_previous(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Rows that have an earlier one in their group of ``keys``, with columns of the row just before.

    ``order_by`` must make the order total; ``columns`` maps columns of the earlier row to new names. Rows are numbered
    across range partitions and each joins number - 1, so a group of any size is spread over many tasks.
    """
    numbered = ordinal_within_groups(df, keys, order_by, "__turn")
    earlier = numbered.select((F.col("__turn") + 1).alias("__next_turn"), *[F.col(quote_name(c)).alias(out) for c, out in columns.items()],
                              *[F.col(quote_name(k)).alias(f"__next_{i}") for i, k in enumerate(keys)])
    same = F.col("__turn") == F.col("__next_turn")
    for i, k in enumerate(keys):
        same = same & F.col(quote_name(k)).eqNullSafe(F.col(f"__next_{i}"))
    return numbered.join(earlier, same).select(*[quote_name(c) for c in df.columns], *[quote_name(out) for out in columns.values()])


def find_duplicates(df: DataFrame, keys: Sequence[str], order_by: str,
                    out: str = "row_num") -> DataFrame:
    """Rows after the first of each key group, with their number in the group.

    Only groups with more than one row need numbering, so rows are first
    narrowed to those groups (a partial count per key and a NULL-safe
    semi-join); the range-partitioned numbering then touches the repeated
    rows only, not the whole table.
    """
    repeated = (df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("__dup_n"))
                  .where(F.col("__dup_n") > 1)
                  .select(*[F.col(quote_name(k)).alias(f"__dup_{i}") for i, k in enumerate(keys)]))
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(quote_name(k)).eqNullSafe(F.col(f"__dup_{i}"))
    candidates = df.join(repeated, cond, "left_semi") if keys else df
    numbered = ordinal_within_groups(candidates, keys, [order_by], out)
    return numbered.where(F.col(out) > 1).withColumn(out, F.col(out).cast("int"))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the lowest ``order_by`` of each key group (NULL keys group).

    A ``min_by`` aggregation: partial results combine map-side, so a key
    that repeats a million times costs no more shuffle than one that doesn't.
    """
    row = F.struct(*[F.col(quote_name(c)).alias(c) for c in df.columns])
    firsts = df.groupBy(*_cols(keys)).agg(F.min_by(row, F.col(quote_name(order_by))).alias("__row"))
    return firsts.select(*[F.col("__row").getField(c).alias(c) for c in df.columns])


def distinct_rows_keep_first(df: DataFrame, order_by: str) -> DataFrame:
    """Collapse rows equal in every column but ``order_by``; keep the lowest."""
    others = [c for c in df.columns if c != order_by]
    firsts = df.groupBy(*_cols(others)).agg(F.min(quote_name(order_by)).alias(order_by))
    return firsts.select(*[quote_name(c) for c in df.columns])


def fill_missing_text(df: DataFrame, value: str = "") -> DataFrame:
    """Replace NULL in every text column; other columns keep their NULLs."""
    return df.fillna(value, subset=[n for n, t in df.dtypes if t == "string"])
