import pytest
from pyspark.sql import functions as F

from quarry.plans import property_sales as ps
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("sale_address_fill", ps.SALE_ADDRESS_FILL_SQL),
    ("sale_address_peer_pairs", ps.SALE_ADDRESS_PEER_PAIRS_SQL),
    ("sale_address_split", ps.SALE_ADDRESS_SPLIT_SQL),
    ("owner_address_split", ps.OWNER_ADDRESS_SPLIT_SQL),
    ("vacant_flag_counts", ps.VACANT_FLAG_COUNTS_SQL),
    ("sale_duplicates", ps.SALE_DUPLICATES_SQL),
    ("sale_dedupe", ps.SALE_DEDUPE_SQL),
    ("parcel_resale_changes", ps.PARCEL_RESALE_CHANGES_SQL),
    ("property_sales_cleanup", ps.PROPERTY_SALES_CLEANUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, name, sql):
    df = getattr(ps, name)(spark, tables)
    assert_same_rows(df, duck(tables), sql)


def test_fill_literal_case(spark):
    from quarry.operators.cleaning import fill_from_peers, peer_candidates
    rows = [(1, "a", None), (2, "a", "y"), (3, "a", "x"), (4, "b", None), (5, None, "z"),
            (6, None, None)]
    df = spark.createDataFrame(rows, "id long, k string, v string")
    got = {r.id: r.v for r in fill_from_peers(df, "k", "v", "id").collect()}
    assert got == {1: "y", 2: "y", 3: "x", 4: None, 5: "z", 6: None}
    pairs = sorted((r.a_id, r.b_id) for r in peer_candidates(df, "k", "v", "id").collect())
    assert pairs == [(1, 2), (1, 3)]


def test_duplicates_and_dedupe_partition_input(spark, tables):
    from quarry.operators.cleaning import dedupe_keep_first, find_duplicates
    rows = [(1, "a"), (2, "a"), (3, None), (4, None)]
    df = spark.createDataFrame(rows, "id long, k string")
    assert sorted(r.id for r in find_duplicates(df, ["k"], "id").collect()) == [2, 4]
    assert sorted(r.id for r in dedupe_keep_first(df, ["k"], "id").collect()) == [1, 3]
    dups = ps.sale_duplicates(spark, tables).select("unique_id")
    kept = ps.sale_dedupe(spark, tables).select("unique_id")
    total = spark.read.parquet(f"{tables}/property_sales.parquet").count()
    both = dups.union(kept)
    assert both.count() == total and both.distinct().count() == total


def test_ordinals_survive_one_hot_group(spark):
    from quarry.operators.cleaning import ordinal_within_groups
    # One key holds most rows; numbering must still be 1..n without gaps.
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot"))
                                      .alias("k"), F.col("id"))
    out = ordinal_within_groups(df, ["k"], ["id"], "n")
    for key, n in (("hot", 4500), ("cold", 500)):
        nums = sorted(r.n for r in out.where(F.col("k") == key).collect())
        assert nums == list(range(1, n + 1))
    first_ids = out.where(F.col("n") == 1).orderBy("k").collect()
    assert [(r.k, r.id) for r in first_ids] == [("cold", 0), ("hot", 1)]


def test_split_edge_cases(spark):
    from quarry.functions.text import split_at_first, split_from_right
    df = spark.createDataFrame([("1 Elm, Salem, OR",), ("1 Elm",), ("Salem, OR",),
                                ("12 Oak St., Salem, OR",), (None,)], "a string")
    head, tail = split_at_first("a")
    got = [(r[0], r[1]) for r in df.select(head, tail).collect()]
    assert got[:2] == [("1 Elm", " Salem, OR"), ("1 Elm", None)]
    right = [tuple(r) for r in df.select(split_from_right("a", 3), split_from_right("a", 2),
                                         split_from_right("a", 1)).collect()]
    assert right[2] == (None, "Salem", " OR")
    assert right[3] == ("12 Oak St.", " Salem", " OR")
    assert right[4] == (None, None, None)


def test_ordinals_do_not_depend_on_partitioning(spark, tables):
    from quarry.operators.cleaning import find_duplicates, renumber_rows
    sales = spark.read.parquet(f"{tables}/property_sales.parquet")
    key = ["parcel_id", "sale_price", "legal_reference"]
    results = []
    for parts in (1, 3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            shuffled = sales.repartition(parts + 1)
            dup = sorted((r.unique_id, r.row_num) for r in find_duplicates(shuffled, key, "unique_id").collect())
            num = sorted((r.row_index, r.unique_id) for r in renumber_rows(shuffled, ["unique_id"]).collect())
            results.append((dup, num))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
    assert [i for i, _ in results[0][1]] == list(range(sales.count()))


def test_resales_of_one_hot_parcel_span_tasks(spark):
    # One made-up parcel holds a third of all sales, each a day and a dollar after the one before.
    rows = spark.range(30_000).selectExpr(
        "id AS unique_id", "if(id % 3 = 0, 'hot', concat('p', id % 5000)) AS parcel_id",
        "timestamp_seconds(86400 * (id div 3) + 3600) AS sale_date", "cast(if(id = 0, 0, id div 3 + 100) AS decimal(18,2)) AS sale_price")
    changes = ps.resale_changes(rows).cache()
    assert changes.count() == 30_000 - rows.select("parcel_id").distinct().count()
    hot = changes.where("parcel_id = 'hot'")
    assert hot.where("previous_unique_id = unique_id - 3 AND days_held = 1").count() == hot.count() == 9_999
    assert [r.price_change_pct for r in hot.orderBy("unique_id").limit(2).collect()] == [None, 100 / 101]
    spread = changes.where("parcel_id = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) > 1
