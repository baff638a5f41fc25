"""Column functions against plain-Python models of their rules, on generated text."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.text import (normalize_phone, parse_integer_text, split_from_right,
                                   split_to_columns, strip_characters)

TEXT = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + string.digits + " ,.-/()+|_\t", max_size=24))


def phone_model(v):
    s = re.sub(r"[^A-Za-z0-9]", "", "nan" if v is None else v)
    return re.sub(r"[^0-9-]", "", s[0:3] + "-" + s[3:6] + "-" + s[6:]).strip("-")


def split_model(v):
    if v is None:
        return (None, None, None)
    parts = v.split(",", 2)
    return tuple(parts + [None] * (3 - len(parts)))


def right_model(v, n):
    if v is None:
        return None
    parts = v.split(",")
    return (parts[-n] or None) if len(parts) >= n else None


def int_model(v):
    if v is None:
        return None
    t = v.strip(" \t\n\x0b\f\r")  # ASCII white space, as trimmed by the job
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", t)
    if not m:
        return None
    n = int(m.group(1))
    return n if -2**63 <= n < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_text_functions_match_models(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    cols = [normalize_phone("v").alias("phone"), *split_to_columns("v", ",", 3),
            split_from_right("v", 1), split_from_right("v", 2), split_from_right("v", 3),
            parse_integer_text("v"), strip_characters("v", "123./_")]
    for v, row in zip(values, df.select("v", *cols).collect()):
        assert row[0] == v
        assert row[1] == phone_model(v)
        assert tuple(row[2:5]) == split_model(v)
        assert (row[5], row[6], row[7]) == (right_model(v, 1), right_model(v, 2), right_model(v, 3))
        assert row[8] == int_model(v)
        assert row[9] == (None if v is None else v.strip("123./_"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.from_regex(r"[ \t]*[+-]?[0-9]{1,12}(\.0{0,3})?[ \t]*|[0-9,]{1,9}|n/a|", fullmatch=True),
                min_size=1, max_size=30))
def test_integer_text_on_count_like_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_integer_text("v")).collect()]
    assert got == [int_model(v) for v in values]
