"""Estimates from other rows, on made-up rooms whose price follows their size and street."""

from pyspark.sql import functions as F

from quarry.operators.estimates import estimate_from_others


def estimates(spark, rows):
    df = spark.createDataFrame(rows, "id long, price long, size double, street string, fold int, features string")
    found = estimate_from_others(df, "id", "price", {"size": F.col("size")}, {"street": F.col("street")}, "estimate")
    assert found.columns == ["id", "price", "estimate"]
    return {r["id"]: r["estimate"] for r in found.collect()}


def rooms():
    return [(k, round(50 * 1.2 ** (k % 5) * 2 ** (k % 2)), float(k % 5), "high" if k % 2 else "low", None, None) for k in range(200)]


def test_a_row_s_own_value_never_reaches_its_estimate(spark):
    rows = rooms()
    before = estimates(spark, rows)
    assert all(abs(before[k] - price) < 0.25 * price for k, price, *_ in rows)
    changed = estimates(spark, [(k, 10**6 if k == 17 else price, *rest) for k, price, *rest in rows])
    assert changed[17] == before[17]
    assert any(changed[k] != before[k] for k in before)


def test_missing_features_and_values(spark):
    odd = [(900, None, None, None, None, None), (901, 0, float("nan"), "high", None, None), (902, -5, 1e9, "unheard", None, None)]
    found = estimates(spark, rooms() + odd)
    assert all(49.99 <= found[k] <= 207.01 for k in (900, 901, 902))
    assert estimates(spark, odd) == {900: 1.0, 901: 1.0, 902: 1.0}
    assert estimates(spark, []) == {}
