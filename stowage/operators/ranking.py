"""Exact row numbering in key order without funnelling a group into one task.

``row_number().over(Window.partitionBy(g).orderBy(k))`` sends each group to
a single task; a window that holds a large share of the table (a burst
second, a whole day) would then be sorted by one core. Here the rows are
range-partitioned on ``(group, order)`` instead, so one group may span many
tasks; each task numbers its rows locally, and a small table of per-task
counts supplies the offsets. The numbered rows are staged once so the
counts and the rows come from the same partitioning even after a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.selection import bounded_broadcast
from stowage.session import staged

_PART = "_rank_part"
_POS = "_rank_pos"


def rank_within(df: DataFrame, order_col: str | list[str], group_cols: tuple[str, ...] | list[str] = (), rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order_col`` order within its group.

    ``order_col`` may be a list of columns. Ties get distinct consecutive
    numbers (as ``row_number``); the order is expected to be unique within a group.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    order = [F.col(c).asc_nulls_first() for c in groups] + [F.col(c).asc_nulls_first() for c in order_cols]
    numbered = staged(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # One row per (task, group): at most tasks + groups rows.
    stats = numbered.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = staged(stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    # The offsets meet the rows where they lie: broadcast (size checked), never a shuffle of all rows.
    stats, _ = bounded_broadcast(stats)
    joined = _null_safe_join(numbered, stats, groups) if groups else numbered.join(stats, _PART, "inner")
    return joined.withColumn(
        rank_col, (F.col("_before") + (F.col(_POS) - F.col("_first")) + F.lit(1)).cast("long")
    ).drop(_PART, _POS, "_first", "_before")


def _null_safe_join(numbered: DataFrame, stats: DataFrame, groups: list[str]) -> DataFrame:
    s = stats.select(
        F.col(_PART).alias("_s_part"), *[F.col(g).alias(f"_s_{g}") for g in groups], "_first", "_before"
    )
    cond = F.col(_PART) == F.col("_s_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    return numbered.join(s, cond, "inner").drop("_s_part", *[f"_s_{g}" for g in groups])


def min_before(df: DataFrame, value_col: str, order_col: str, group_cols: tuple[str, ...] | list[str],
               out_col: str, descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the minimum of ``value_col`` over earlier rows of the same group.

    "Earlier" follows ``order_col`` (descending if asked). Like
    :func:`rank_within`, a large group is spread over range partitions: each
    task takes a running minimum over its own slice, and a small per-task
    table carries the minimum of all earlier slices of the group. The running
    minimum is a window clustered on (slice, group): one shuffle hashed on the
    slice as well, so a hot group stays spread over many tasks.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    o = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    order = [F.col(g).asc_nulls_first() for g in groups] + [o]
    sliced = staged(df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()))
    local = Window.partitionBy(_PART, *groups).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    with_local = sliced.withColumn("_local_min", F.min(value_col).over(local))
    stats = sliced.groupBy(_PART, *groups).agg(F.min(value_col).alias("_slice_min"))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = staged(stats.withColumn("_carry", F.min("_slice_min").over(earlier)).drop("_slice_min"))
    stats, _ = bounded_broadcast(stats)
    joined = with_local.join(stats, [_PART, *groups], "inner")
    return joined.withColumn(out_col, F.least(F.col("_local_min"), F.col("_carry"))).drop(_PART, "_local_min", "_carry")


def with_neighbours(df: DataFrame, order_col: str, group_col: str, before_col: str, last_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``before_col``, the row before in the same group as a struct (NULL for the first), and ``last_col``, whether none follows.

    Like :func:`min_before`, a large group is spread over range partitions:
    neighbours are found within each task's slice, and a small table of the
    slices' first and last rows joins the slices. A NULL group has no rows before.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(group_col, order_col, *[c for c in df.columns if c not in (group_col, order_col)])
    order = [F.col(group_col).asc_nulls_first(), F.col(order_col).asc_nulls_first()]
    sliced = staged(df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()))
    # One row per task; structs compare by group, then order.
    ends = sliced.groupBy(_PART).agg(F.min(F.struct(group_col)).alias("_low"), F.max(row).alias("_high"))
    slices = Window.orderBy(_PART)
    ends = staged(ends.select(_PART, F.lag("_high").over(slices).alias("_earlier"), F.lead("_low").over(slices).alias("_later")))
    local = Window.partitionBy(_PART, group_col).orderBy(order_col)
    near = sliced.select("*", F.lag(row).over(local).alias("_before"), F.lead(F.lit(True)).over(local).alias("_followed"))
    carried = F.when(F.col("_earlier")[group_col] == F.col(group_col), F.col("_earlier"))
    followed = F.col("_followed").isNotNull() | (F.col("_later").isNotNull() & F.col("_later")[group_col].eqNullSafe(F.col(group_col)))
    return near.join(F.broadcast(ends), _PART).select(
        *df.columns, F.when(F.col(group_col).isNotNull(), F.coalesce("_before", carried)).alias(before_col), (~followed).alias(last_col)
    )
