"""Column expressions used across the jobs. All are built-in Spark expressions."""

from qalake.functions.casts import cast_boolean, cast_int, cast_string, cast_timestamp, cast_to
from qalake.functions.time import (
    elapsed_days,
    elapsed_seconds,
    month_key,
    month_start,
    parse_time,
    round_half_up,
    tenure_years,
    weekday,
)

__all__ = [
    "cast_boolean", "cast_int", "cast_string", "cast_timestamp", "cast_to",
    "elapsed_days", "elapsed_seconds", "month_key", "month_start", "parse_time",
    "round_half_up", "tenure_years", "weekday",
]
