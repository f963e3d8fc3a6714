"""As-of joins: to each row, the version that was current at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.ranking import min_before


def current_version(rows: DataFrame, key: str, time: str, versions: DataFrame, version_key: str, version_time: str, number: str) -> DataFrame:
    """Add ``number`` to ``rows``: the highest one among the versions of ``key`` that began at or before ``time``.

    ``versions`` has ``version_key``, ``version_time`` and ``number`` (a long;
    repeats don't matter). Rows without a key, a time or an earlier version get NULL.

    Rows and versions are sorted together by key and time and cut into ranges;
    each range passes its highest number on to the next. A key with a large
    share of all rows and versions thus spreads over many tasks, and no row
    meets more than one version.
    """
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    row = F.struct(*(F.col(c) for c in rows.columns)).alias("_row")
    # At the same instant, versions come before rows.
    events = rows.where(dated).select(F.col(key).alias("_key"), F.struct(F.col(time).alias("time"), F.lit(1).alias("kind")).alias("_at"), row)
    began = versions.where(F.col(version_key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(version_key).alias("_key"),
        F.struct(F.col(version_time).alias("time"), F.lit(0).alias("kind")).alias("_at"),
        (-F.col(number)).alias("_number"),
    )
    found = min_before(events.unionByName(began, allowMissingColumns=True), "_number", "_at", ["_key"], "_least")
    found = found.where(F.col("_row").isNotNull()).select("_row.*", (-F.col("_least")).alias(number))
    return found.unionByName(rows.where(~dated).withColumn(number, F.lit(None).cast("long")))
