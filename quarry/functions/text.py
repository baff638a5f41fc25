"""Text column transforms: trimming, splitting, recoding and number parsing.

All functions map ``Column -> Column`` and compile to native Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import as_column


def strip_characters(col: Column | str, chars: str, side: str = "both") -> Column:
    """Remove any of ``chars`` (a character set) from one or both ends."""
    c = as_column(col)
    trim = {"both": F.btrim, "left": F.ltrim, "right": F.rtrim}[side]
    return trim(c, F.lit(chars))


def replace_substrings(col: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal substring replacements in the given order."""
    c = as_column(col)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def recode_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map whole values; values not in ``mapping`` (and NULL) pass through."""
    c = as_column(col)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def split_to_columns(col: Column | str, delimiter: str, pieces: int) -> list[Column]:
    """Split from the left into ``pieces`` parts; the last keeps the remainder.

    Missing parts are NULL and no part is trimmed.
    """
    parts = F.split(as_column(col), re.escape(delimiter), pieces)
    return [F.get(parts, i) for i in range(pieces)]


def split_at_first(col: Column | str, delimiter: str = ",") -> tuple[Column, Column]:
    """Text before and after the first delimiter; (text, NULL) when absent."""
    head, tail = split_to_columns(col, delimiter, 2)
    return head, tail


def split_from_right(col: Column | str, n: int, delimiter: str = ",") -> Column:
    """The ``n``-th piece counted from the right (1 = last).

    Splits at every delimiter. A piece that does not exist or is empty is NULL.
    """
    parts = F.split(as_column(col), re.escape(delimiter))
    return F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))


def normalize_phone(col: Column | str) -> Column:
    """Rewrite a phone number as ``ddd-ddd-rest``.

    Keeps ASCII letters and digits (a missing value counts as the text
    ``nan``), inserts dashes after the third and sixth characters, removes
    everything but digits and dashes, then strips dashes from both ends.
    Short input yields short or empty pieces, so ``N/a`` and NULL become ''.
    """
    s = F.regexp_replace(F.coalesce(as_column(col).cast("string"), F.lit("nan")),
                         "[^A-Za-z0-9]", "")
    sliced = F.concat(F.substr(s, F.lit(1), F.lit(3)), F.lit("-"),
                      F.substr(s, F.lit(4), F.lit(3)), F.lit("-"),
                      F.substr(s, F.lit(7)))
    return F.btrim(F.regexp_replace(sliced, "[^0-9-]", ""), F.lit("-"))


# Whole-number text: optional sign and digits, optionally a point and zeros.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def trim_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_column(col), r"^\s+|\s+$", "")


def parse_integer_text(col: Column | str) -> Column:
    """Parse trimmed whole-number text into BIGINT; anything else is NULL.

    ``' 1234 '`` and ``'1234.0'`` parse; ``''``, ``'1,234'`` and ``'n/a'`` do not.
    """
    t = trim_whitespace(col)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), digits.try_cast("bigint"))


def integer_text_status(col: Column | str) -> Column:
    """'parsed', 'missing' (NULL or blank) or 'unparsable' for count text."""
    c = as_column(col)
    t = trim_whitespace(c)
    return (F.when(c.isNull() | (t == ""), F.lit("missing"))
            .when(parse_integer_text(c).isNotNull(), F.lit("parsed"))
            .otherwise(F.lit("unparsable")))
