"""Column expressions: the scalar rules of the warehouse as built-in Spark functions."""

from tiermart.functions.dates import (
    date_literal,
    first_of_month,
    load_stamp,
    month_diff,
    month_label,
    parse_int_date,
    year_diff,
    years_before,
)
from tiermart.functions.numeric import div_or_zero, int_div, int_mean, long_sum, percent_text
from tiermart.functions.text import (
    UNKNOWN,
    concat_nullsafe,
    decode,
    join_key,
    normalized_code,
    remove_all,
    standardize,
    strip_prefix,
    text_length,
)

__all__ = [
    "UNKNOWN",
    "concat_nullsafe",
    "date_literal",
    "decode",
    "div_or_zero",
    "first_of_month",
    "int_div",
    "int_mean",
    "join_key",
    "load_stamp",
    "long_sum",
    "month_diff",
    "month_label",
    "normalized_code",
    "parse_int_date",
    "percent_text",
    "remove_all",
    "standardize",
    "strip_prefix",
    "text_length",
    "year_diff",
    "years_before",
]
