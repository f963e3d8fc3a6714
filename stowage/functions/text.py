"""Text rendering of values for snapshots and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def micro_text(col: Column | str) -> Column:
    """A wall-clock time as text with exactly six fraction digits; NULL stays NULL.

    Formatting functions would read the time in the session's zone and move
    times that a clock change skips; the plain cast does not.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0"))


def second_text(col: Column | str) -> Column:
    """A wall-clock time as text to the second; the fraction is dropped, not rounded."""
    return F.substring_index((F.col(col) if isinstance(col, str) else col).cast("string"), ".", 1)


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Render a value as text for a finding: times with six fraction digits, others cast."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return micro_text(col)
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")
