"""Time windows and ordered batches.

* spines: one row per window of a range (hourly, stepped with a clamped
  last step, or N equal spans), built with ``spark.range`` so they are
  ordinary distributed tables;
* window counts: rows are mapped to their window by arithmetic on the time
  value (no range join), counted with partial aggregation, then joined to
  the spine so empty windows show 0;
* adaptive buckets: windows halved until they hold at most ``cap`` rows or
  span at most ``min_seconds``, computed on a per-second histogram;
* batches and pages: exact positions in key order via
  :func:`stowage.operators.ranking.rank_within`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions.times import micros_of, wall_from_micros, wall_micros, wall_time
from stowage.operators.ranking import rank_within

_HOUR_US = 3_600_000_000


def step_spine(spark: SparkSession, start, end, step: dt.timedelta, clamp: bool = True,
               start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """Windows ``[start + k*step, min(start + (k+1)*step, end))`` while the start is before ``end``.

    Includes ``window_index`` (k). With ``clamp=False`` the last window keeps its full step.
    """
    s_us, e_us = micros_of(start), micros_of(end)
    step_us = int(step / dt.timedelta(microseconds=1))
    n = max(0, -(-(e_us - s_us) // step_us))
    lo = F.lit(s_us) + F.col("id") * F.lit(step_us)
    hi = lo + F.lit(step_us)
    if clamp:
        hi = F.least(hi, F.lit(e_us))
    return spark.range(n).select(
        F.col("id").cast("long").alias("window_index"),
        wall_from_micros(lo).alias(start_col),
        wall_from_micros(hi).alias(end_col),
    )


def hour_spine(spark: SparkSession, start, end, **kw) -> DataFrame:
    """One-hour windows of ``[start, end)``."""
    return step_spine(spark, start, end, dt.timedelta(hours=1), **kw)


def window_index(col: str, start, step: dt.timedelta) -> F.Column:
    """Index k of the ``step``-wide window from ``start`` holding the wall-clock value ``col``."""
    step_us = int(step / dt.timedelta(microseconds=1))
    return F.floor((wall_micros(col) - F.lit(micros_of(start))) / F.lit(step_us)).cast("long")


def count_per_window(rows: DataFrame, time_col: str, start, end, step: dt.timedelta,
                     weight_col: str | None = None, count_col: str = "n", clamp: bool = True,
                     start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """Rows (or the sum of ``weight_col``) per stepped window of ``[start, end)``; empty windows 0."""
    spark = rows.sparkSession
    inside = rows.where((F.col(time_col) >= wall_time(start)) & (F.col(time_col) < wall_time(end)))
    measure = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = inside.groupBy(window_index(time_col, start, step).alias("window_index")).agg(
        measure.cast("long").alias(count_col)
    )
    spine = step_spine(spark, start, end, step, clamp=clamp, start_col=start_col, end_col=end_col)
    return (
        spine.join(counts, "window_index", "left")
        .select(start_col, end_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col))
    )


def equal_width_span(col: str, start, end, n: int) -> F.Column:
    """Span index 0..n-1 of ``[start, end)`` cut into n spans of floor((end-start)/n) microseconds.

    The last span absorbs the remainder and ends at ``end``; values outside give NULL.
    """
    s_us, e_us = micros_of(start), micros_of(end)
    width = (e_us - s_us) // n
    idx = F.floor((wall_micros(col) - F.lit(s_us)) / F.lit(width)).cast("int")
    inside = (F.col(col) >= wall_time(start)) & (F.col(col) < wall_time(end))
    return F.when(inside, F.least(idx, F.lit(n - 1)))


def adaptive_buckets(events: DataFrame, time_col: str, start, end, cap: int = 5000,
                     min_seconds: int = 2, root: dt.timedelta = dt.timedelta(hours=1),
                     weight_col: str | None = None) -> DataFrame:
    """Size-bounded time buckets of ``[start, end)``.

    Each root window (``root`` wide, from ``start``) is halved at
    ``lo + floor((hi - lo) / 2)`` whole seconds until it holds at most
    ``cap`` rows or spans at most ``min_seconds``; empty windows give no
    bucket. A bucket still over ``cap`` (a burst inside ``min_seconds``) is
    read in ``pages = ceil(n / cap)`` pages. The work runs on a per-second
    histogram: each second's chain of enclosing windows is derived in closed
    form, windows are counted once per level, and each second picks the
    coarsest window that qualifies. A qualifying window's descendants all
    qualify (counts only shrink, spans only narrow), so that window is the
    bucket the recursive halving would stop at. ``weight_col`` lets the caller pass
    pre-aggregated counts instead of one row per event.

    Returns ``window_start, window_end, n, pages``.
    """
    s_sec = micros_of(start) // 1_000_000
    e_sec = micros_of(end) // 1_000_000
    root_sec = int(root.total_seconds())
    levels = max(1, (root_sec // max(1, min_seconds)).bit_length() + 1)

    measure = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    inside = events.where((F.col(time_col) >= wall_time(start)) & (F.col(time_col) < wall_time(end)))
    # Per-second counts first: partial aggregation collapses a burst second map-side.
    hist = inside.groupBy(F.floor(wall_micros(time_col) / F.lit(1_000_000)).cast("long").alias("sec")).agg(
        measure.cast("long").alias("n_sec")
    )
    root_lo = F.lit(s_sec) + F.floor((F.col("sec") - F.lit(s_sec)) / F.lit(root_sec)).cast("long") * F.lit(root_sec)
    # One root holds at most root_sec histogram rows whatever the data size, so the
    # histogram is partitioned by root once and every later step stays inside a root.
    hist = hist.withColumn("root", root_lo).repartition("root")
    root_hi = F.least(F.col("root") + F.lit(root_sec), F.lit(e_sec))
    first = F.array(F.struct(F.col("root").alias("lo"), root_hi.alias("hi")))

    def split(acc, _x):
        last = F.element_at(acc, -1)
        lo, hi = last["lo"], last["hi"]
        mid = lo + F.floor((hi - lo) / F.lit(2)).cast("long")
        nxt = F.when(hi - lo <= F.lit(min_seconds), last).otherwise(
            F.when(F.col("sec") < mid, F.struct(lo.alias("lo"), mid.alias("hi"))).otherwise(
                F.struct(mid.alias("lo"), hi.alias("hi"))
            )
        )
        return F.concat(acc, F.array(nxt))

    chains = hist.select(
        "root", "sec", "n_sec",
        F.array_distinct(F.aggregate(F.sequence(F.lit(1), F.lit(levels)), first, split)).alias("chain"),
    )
    nodes = chains.select("root", "sec", "n_sec", F.posexplode("chain").alias("level", "node")).select(
        "root", "sec", "n_sec", "level", F.col("node.lo").alias("lo"), F.col("node.hi").alias("hi")
    )
    counted = nodes.withColumn("n", F.sum("n_sec").over(Window.partitionBy("root", "lo", "hi")).cast("long"))
    qualified = counted.where((F.col("n") <= F.lit(cap)) | ((F.col("hi") - F.col("lo")) <= F.lit(min_seconds)))
    chosen = qualified.withColumn("_best", F.min("level").over(Window.partitionBy("root", "sec"))).where(
        F.col("level") == F.col("_best")
    )
    buckets = chosen.groupBy("root", "lo", "hi").agg(F.max("n").alias("n"))
    return buckets.select(
        wall_from_micros(F.col("lo") * F.lit(1_000_000)).alias("window_start"),
        wall_from_micros(F.col("hi") * F.lit(1_000_000)).alias("window_end"),
        F.col("n").cast("long").alias("n"),
        F.ceil(F.col("n") / F.lit(cap)).cast("int").alias("pages"),
    )


def key_batches(df: DataFrame, key: str, size: int = 200, group_cols=(), batch_col: str = "batch") -> DataFrame:
    """Batches of ``size`` keys in key order: batch = (rank - 1) div size; the last may be short."""
    ranked = rank_within(df, key, group_cols, rank_col="_rank")
    return ranked.withColumn(batch_col, F.floor((F.col("_rank") - 1) / F.lit(size)).cast("int")).drop("_rank")


def pages(df: DataFrame, key: str, cap: int = 5000, group_cols=(), page_col: str = "page") -> DataFrame:
    """Pages of ``cap`` rows in key order; every page but the last holds exactly ``cap`` rows."""
    return key_batches(df, key, cap, group_cols, page_col)


def from_offset(df: DataFrame, key: str, offset: int, group_cols=(), position_col: str = "position") -> DataFrame:
    """Rows at 0-based position >= ``offset`` in key order, with their position."""
    ranked = rank_within(df, key, group_cols, rank_col="_rank")
    return (
        ranked.withColumn(position_col, (F.col("_rank") - 1).cast("long"))
        .where(F.col(position_col) >= F.lit(offset))
        .drop("_rank")
    )


def every_nth(df: DataFrame, key: str, n: int = 100, group_cols=(), rank_col: str = "rank") -> DataFrame:
    """A preview sample: rows at rank 1, n+1, 2n+1, ... in key order."""
    ranked = rank_within(df, key, group_cols, rank_col=rank_col)
    return ranked.where((F.col(rank_col) - 1) % F.lit(n) == 0)
