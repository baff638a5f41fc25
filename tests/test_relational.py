import datetime as dt

import pytest


@pytest.fixture()
def members(spark):
    return spark.createDataFrame([(None,), (0,), (1,), (7,)], "b long")


def _vals(df):
    return sorted((r.b for r in df.collect()), key=lambda v: (v is not None, v))


def test_apply_column_function(spark):
    from quarry.functions.udf import apply_column_function
    df = spark.createDataFrame([("ab",), (None,)], "s string")
    assert [r[0] for r in df.select(apply_column_function("s", str.upper)).collect()] == ["AB", None]
