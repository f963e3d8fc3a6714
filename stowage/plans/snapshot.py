"""Snapshot: copy a whole table once, times rendered as text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowage.operators.conform import times_as_text
from stowage.spec import TableSpec


class SnapshotCountMismatch(RuntimeError):
    pass


def snapshot(source: DataFrame, spec: TableSpec, target: str) -> int:
    """Write every source row (orphans included) to ``target`` with wall-clock times as text.

    Times become 'yyyy-MM-dd HH:mm:ss.SSSSSS' with six fraction digits. The
    written table is counted against the source; a difference raises.
    Returns the row count.
    """
    rows = times_as_text(source.select(*spec.columns), spec.time_columns)
    rows.write.mode("overwrite").parquet(target)
    expected = source.count()
    written = source.sparkSession.read.parquet(target).count()
    if written != expected:
        raise SnapshotCountMismatch(f"snapshot wrote {written} rows, source has {expected}")
    return written
