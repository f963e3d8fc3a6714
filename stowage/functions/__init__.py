"""Column expressions used across the library (all JVM-side built-ins)."""

from stowage.functions.numbers import round_half_away_to_int
from stowage.functions.text import micro_text, second_text, value_text
from stowage.functions.times import (
    aged_window,
    day_start,
    hour_start,
    instant_to_local,
    local_date_of_instant,
    local_to_instant,
    utc_to_local,
    wall_time,
)

__all__ = [
    "aged_window",
    "day_start",
    "hour_start",
    "instant_to_local",
    "local_date_of_instant",
    "local_to_instant",
    "micro_text",
    "round_half_away_to_int",
    "second_text",
    "utc_to_local",
    "value_text",
    "wall_time",
]
