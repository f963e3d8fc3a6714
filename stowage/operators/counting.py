"""Counting: windows, days, months and children by their parent's time.

Counts of children by parent time are taken per foreign key first
(``groupBy(fk).count()`` aggregates map-side, so a parent with a huge share
of children becomes one row before any shuffle) and only then joined to the
parents, which are unique by key. The join therefore never sees the skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.times import local_date_of_instant, midnight
from stowage.operators.selection import bounded_broadcast, in_range
from stowage.spec import LOCAL_ZONE, Relation


def count_rows(df: DataFrame, col: str = "n") -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(col))


def children_per_parent(children: DataFrame, rel: Relation, col: str = "n_children") -> DataFrame:
    """Child count per foreign key (NULL keys excluded), aggregated before any shuffle."""
    return (
        children.where(F.col(rel.foreign_key).isNotNull())
        .groupBy(rel.foreign_key)
        .agg(F.count(F.lit(1)).cast("long").alias(col))
    )


def parents_with_child_counts(parents: DataFrame, children: DataFrame, rel: Relation, col: str = "n_children") -> DataFrame:
    """Parents (all columns) with their number of children; childless parents are dropped.

    A parent set of bounded size is broadcast and filters the child scan
    first, so only its children are aggregated; a larger one meets the
    per-key counts of all children. Either way the children are counted per
    key before any shuffle.
    """
    keys, small = bounded_broadcast(parents.select(F.col(rel.parent.key).alias(rel.foreign_key)))
    kids = children.join(keys, rel.foreign_key, "left_semi") if small else children
    counts = children_per_parent(kids, rel, col).withColumnRenamed(rel.foreign_key, rel.parent.key)
    return parents.join(counts, rel.parent.key, "inner")


def count_children_in_window(parents: DataFrame, children: DataFrame, rel: Relation, start, end, col: str = "n") -> DataFrame:
    """One row: children whose parent was created in ``[start, end)``."""
    window = in_range(parents, rel.parent.time_col, start, end).select(rel.parent.key)
    return parents_with_child_counts(window, children, rel).agg(
        F.coalesce(F.sum("n_children"), F.lit(0)).cast("long").alias(col)
    )


def day_spine(spark: SparkSession, start, end, col: str = "day") -> DataFrame:
    """One row per local date in ``[start, end)``."""
    first = midnight(start).date()
    n = (midnight(end).date() - first).days
    return spark.range(max(0, n)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(col))


def count_by_day(df: DataFrame, time_col: str, col: str = "n", weight_col: str | None = None, day_col: str = "day") -> DataFrame:
    """Rows (or summed weights) per wall-clock date of ``time_col``; NULL times are dropped."""
    measure = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.to_date(F.col(time_col)).alias(day_col))
        .agg(measure.cast("long").alias(col))
    )


def count_by_local_day_of_instant(df: DataFrame, time_col: str, zone: str = LOCAL_ZONE, col: str = "n", day_col: str = "day") -> DataFrame:
    """Rows per local date (in ``zone``) of an instant column."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(local_date_of_instant(time_col, zone).alias(day_col))
        .agg(F.count(F.lit(1)).cast("long").alias(col))
    )


def count_by_local_month_of_instant(df: DataFrame, time_col: str, zone: str = LOCAL_ZONE, col: str = "n", month_col: str = "month") -> DataFrame:
    """Rows per local calendar month (first day of the month) of an instant column."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.trunc(local_date_of_instant(time_col, zone), "month").alias(month_col))
        .agg(F.count(F.lit(1)).cast("long").alias(col))
    )


def children_by_parent_day(parents: DataFrame, children: DataFrame, rel: Relation, start, end, col: str = "n") -> DataFrame:
    """Children per local date of their parent's creation, for parents in ``[start, end)``."""
    window = in_range(parents, rel.parent.time_col, start, end).select(rel.parent.key, rel.parent.time_col)
    with_counts = parents_with_child_counts(window, children, rel)
    return count_by_day(with_counts, rel.parent.time_col, col=col, weight_col="n_children")


def on_spine(spine: DataFrame, counts: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join counts to a spine; missing counts become 0."""
    joined = spine.join(counts, key, "left")
    return joined.select(
        *[c for c in spine.columns],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
    )


def days_between(start, end) -> int:
    return (midnight(end) - midnight(start)) // dt.timedelta(days=1)
