"""Aged archive: copy the parents that turned N days old, with their children.

The scheduled archive runs on a day window (``aged_window``); running it
every hour on the same day lands each row once, because both archives are
written by key. Children go first, so a parent never sits in the archive
without its children. :func:`catch_up` finds aged days that have source
parents but are missing from the parent archive and archives them all in
one run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.times import aged_window, midnight
from stowage.plans.backfill import HOUR, Targets, family_rows, write_children, write_parents
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.spec import ARCHIVE_DATE, LOCAL_ZONE, Relation


def archive_window(as_of=None, age_days: int = 30, start=None, end=None) -> tuple[dt.datetime, dt.datetime]:
    """An explicit ``[start, end)``, or the aged day if either bound is missing."""
    if start is not None and end is not None:
        return start, end
    return aged_window(as_of, age_days)


def archive_family(parents: DataFrame, children: DataFrame, rel: Relation, start, end, targets: Targets,
                   zone: str = LOCAL_ZONE, days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Archive parents of ``[start, end)`` (optionally only ``days``) and their children.

    Children are written first, whatever their own creation time: one without
    is stored without, and holds nothing back. Parents are written with the
    spec's doubles rounded to int. Returns the staged (children, parents)
    batches as written.
    """
    if days is not None:
        # One row per day: filter the parents in place, before their children are looked up.
        day_set, _ = bounded_broadcast(days.select(F.col(ARCHIVE_DATE).alias("_day")))
        parents = parents.join(day_set, F.to_date(F.col(rel.parent.time_col)) == F.col("_day"), "left_semi")
    p, c = family_rows(parents, children, rel, start, end)
    written_children = write_children(c, rel, targets.children, zone, reject_broken=False)
    written_parents = write_parents(p.drop(HOUR), rel, targets.parents, round_doubles=True, zone=zone)
    return written_children, written_parents


def missing_days(parents: DataFrame, parent_archive: DataFrame, rel: Relation, before) -> DataFrame:
    """Local days before ``before`` that have source parents but no parent archive row."""
    src = (
        parents.where(F.col(rel.parent.time_col) < F.lit(str(midnight(before))).cast("timestamp_ntz"))
        .select(F.to_date(F.col(rel.parent.time_col)).alias(ARCHIVE_DATE)).distinct()
    )
    present = parent_archive.select(ARCHIVE_DATE).distinct()
    return src.join(present, ARCHIVE_DATE, "left_anti")


def catch_up(parents: DataFrame, children: DataFrame, parent_archive: DataFrame, rel: Relation, as_of,
             targets: Targets, age_days: int = 30, zone: str = LOCAL_ZONE) -> DataFrame:
    """Archive every aged day missing from the parent archive; returns ``day, parents, children``."""
    horizon = midnight(as_of) - dt.timedelta(days=age_days)
    days = staged(missing_days(parents, parent_archive, rel, horizon))
    start = dt.datetime(1, 1, 1)
    kids, pars = archive_family(parents, children, rel, start, horizon, targets, zone, days=days)
    n_par = pars.groupBy(ARCHIVE_DATE).agg(F.count(F.lit(1)).cast("long").alias("parents"))
    n_kid = kids.groupBy(ARCHIVE_DATE).agg(F.count(F.lit(1)).cast("long").alias("children"))
    return (
        days.join(n_par, ARCHIVE_DATE, "left").join(n_kid, ARCHIVE_DATE, "left")
        .select(F.col(ARCHIVE_DATE).alias("day"),
                F.coalesce("parents", F.lit(0)).cast("long").alias("parents"),
                F.coalesce("children", F.lit(0)).cast("long").alias("children"))
    )
