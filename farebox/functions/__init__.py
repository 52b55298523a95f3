"""Column expressions: casts, time conversions, keys and code labels.

Each function returns a ``Column`` built from Spark's own functions, so
Catalyst sees through it and whole-stage code generation keeps it on the JVM.
"""

from farebox.functions.casts import money, strict_int, whole_int_or_null, whole_long_or_null
from farebox.functions.keys import surrogate_key
from farebox.functions.times import (
    duration_minutes,
    minute_index,
    month_date,
    month_start,
    ns_to_timestamp,
    ntz_literal,
    parse_timestamp_text,
    valid_timestamp_text,
)

__all__ = [
    "duration_minutes",
    "minute_index",
    "money",
    "month_date",
    "month_start",
    "ns_to_timestamp",
    "ntz_literal",
    "parse_timestamp_text",
    "strict_int",
    "surrogate_key",
    "valid_timestamp_text",
    "whole_int_or_null",
    "whole_long_or_null",
]
