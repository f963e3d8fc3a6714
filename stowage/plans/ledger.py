"""The copy run log: which hour windows of which table are done.

An hour ``[h, h+1)`` of a table is done when the log holds an attempt for
that table with exactly that window and status ``ok`` or ``empty``;
attempts on sub-windows (the pages of a burst) do not count. A restarted
backfill copies only the hours that are not done. :func:`coverage` looks at
time instead: there, an hour that was copied in parts is covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.operators.buckets import hour_spine
from stowage.operators.ranking import rank_within

DONE = ("ok", "empty")


def hour_table_spine(spark: SparkSession, start, end, tables: tuple[str, ...]) -> DataFrame:
    """One row per table and hour of ``[start, end)``."""
    spine = hour_spine(spark, start, end).select("window_start", "window_end")
    out = None
    for name in tables:
        part = spine.select(F.lit(name).alias("table_name"), "window_start", "window_end")
        out = part if out is None else out.unionByName(part)
    return out


def attempts_per_window(run_log: DataFrame) -> DataFrame:
    """Per table and exact window: attempts, whether one finished, and the latest attempt's status."""
    return run_log.groupBy("table_name", "window_start", "window_end").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.col("status").isin(*DONE).cast("int")).alias("_done"),
        F.max_by("status", "attempt_id").alias("last_status"),
    )


def pending_hours(spark: SparkSession, run_log: DataFrame, start, end, tables: tuple[str, ...]) -> DataFrame:
    """Hours of ``[start, end)`` per table not yet done: ``table_name, window_start, window_end, attempts, last_status``."""
    spine = hour_table_spine(spark, start, end, tables)
    tried = attempts_per_window(run_log)
    j = spine.join(tried, ["table_name", "window_start", "window_end"], "left")
    return j.where(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "table_name", "window_start", "window_end",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"), "last_status",
    )


def coverage(run_log: DataFrame) -> DataFrame:
    """What finished attempts cover of the time between a table's first and last attempt, as few spans as possible.

    Windows may overlap or lie within each other; those that meet make one
    span. Output: ``table_name, span_start, span_end, covered``, with the gaps as
    spans that are not covered. A log has a few windows per hour of data, so one task sorts those of a table.
    """
    windows = run_log.where("window_start < window_end")
    done = windows.where(F.col("status").isin(*DONE)).select("table_name", "window_start", "window_end").distinct()
    # Empty windows at both ends make gaps there look like any other.
    ends = windows.groupBy("table_name").agg(F.min("window_start").alias("_first"), F.max("window_end").alias("_last"))
    for end in ("_first", "_last"):
        done = done.unionByName(ends.select("table_name", F.col(end).alias("window_start"), F.col(end).alias("window_end")))
    in_order = Window.partitionBy("table_name").orderBy("window_start", "window_end")
    reached = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = done.withColumn("_new", F.coalesce(F.col("window_start") > reached, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_span", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy("table_name", "_span").agg(F.min("window_start").alias("_start"), F.max("window_end").alias("_end"))
    spans = spans.withColumn("_next", F.lead("_start").over(Window.partitionBy("table_name").orderBy("_span")))
    both = F.array(
        F.struct(F.col("_start").alias("span_start"), F.col("_end").alias("span_end"), F.lit(True).alias("covered")),
        F.struct(F.col("_end").alias("span_start"), F.col("_next").alias("span_end"), F.lit(False).alias("covered")),
    )
    return spans.select("table_name", F.inline(both)).where("span_start < span_end")


def next_attempts(run_log: DataFrame, ledger: DataFrame, started_at, finished_at) -> DataFrame:
    """Run-log rows for a new run's ledger, numbered after the log's highest ``attempt_id``."""
    base = run_log.agg(F.max("attempt_id")).first()[0] or 0
    prior = attempts_per_window(run_log).select("table_name", "window_start", "window_end", F.col("attempts").alias("_prior"))
    numbered = rank_within(ledger, ["table_name", "window_start"], rank_col="_n")
    j = numbered.join(prior, ["table_name", "window_start", "window_end"], "left")
    return j.select(
        (F.lit(base) + F.col("_n")).cast("long").alias("attempt_id"),
        "table_name", "window_start", "window_end",
        (F.coalesce(F.col("_prior"), F.lit(0)) + 1).cast("int").alias("attempt"),
        "status", F.col("rows_written").cast("long").alias("rows_copied"),
        F.lit(str(started_at)).cast("timestamp_ntz").alias("started_at"),
        F.lit(str(finished_at)).cast("timestamp_ntz").alias("finished_at"),
        F.lit(None).cast("string").alias("message"),
    )
