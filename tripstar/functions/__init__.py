"""Column functions: tolerant typing, decoding, calendar parts and keys."""

from .calendar import (
    date_key,
    day_name,
    duration_seconds,
    is_weekend,
    month_label,
    month_name,
    week_of_year,
)
from .codes import (
    clean_passenger_count,
    decode,
    normalize_flag,
    null_if_negative,
    passenger_count_status,
    round_to_long,
)
from .coerce import (
    default_flag,
    double_from_text,
    integer_from_text,
    to_double,
    to_integer,
    to_text,
    to_wall_clock,
    wall_clock_from_text,
)
from .keys import hash_key, trip_id
from .text import has_edge_whitespace, trim_whitespace

__all__ = [
    "clean_passenger_count",
    "date_key",
    "day_name",
    "decode",
    "default_flag",
    "double_from_text",
    "duration_seconds",
    "has_edge_whitespace",
    "hash_key",
    "integer_from_text",
    "is_weekend",
    "month_label",
    "month_name",
    "normalize_flag",
    "null_if_negative",
    "passenger_count_status",
    "round_to_long",
    "to_double",
    "to_integer",
    "to_text",
    "to_wall_clock",
    "trim_whitespace",
    "trip_id",
    "wall_clock_from_text",
    "week_of_year",
]
