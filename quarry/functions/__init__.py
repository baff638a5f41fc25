"""Column -> Column transforms: native Spark expressions, plus a pandas-UDF wrapper for caller code."""

from quarry.functions.columns import as_column, quote_name
from quarry.functions.dates import utc_date, week_start
from quarry.functions.numbers import format_postal_code, percentage, present
from quarry.functions.udf import apply_column_function
from quarry.functions.text import (integer_text_status, normalize_phone,
                                   parse_integer_text, recode_values, replace_substrings,
                                   split_at_first, split_from_right, split_to_columns,
                                   strip_characters, trim_whitespace)

__all__ = [
    "apply_column_function", "as_column", "quote_name", "utc_date", "week_start",
    "format_postal_code", "percentage", "present",
    "integer_text_status", "normalize_phone", "parse_integer_text", "recode_values",
    "replace_substrings", "split_at_first", "split_from_right",
    "split_to_columns", "strip_characters", "trim_whitespace",
]
