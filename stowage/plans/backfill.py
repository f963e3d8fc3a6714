"""Backfill: copy parents and their children for a time range into the archives.

One distributed plan per run replaces the hour-by-hour loop of a row-capped
copier: parents of the range are selected with a pushed-down filter, their
children joined by foreign key, each child tagged with its parent's local
hour, and both archives written by key (:func:`replace_rows`), children
first. A child that breaks a required column (NULL key or creation time) is
rejected and fails its hour: the hour's other children are written, the run
reports the failure, and the run ledger keeps it so that a later run redoes
that hour.

The ledger has one row per table and hour: ``table_name, window_start,
window_end, status ('ok' | 'empty' | 'failed'), rows_written``. The caller of a
run also gets ``rows_rejected``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.times import hour_start
from stowage.operators.buckets import hour_spine
from stowage.operators.conform import archive_shape, require_not_null
from stowage.operators.selection import bounded_broadcast, in_range
from stowage.session import staged
from stowage.sources.archive import replace_rows
from stowage.sources.tables import archive_schema_of
from stowage.spec import LOCAL_ZONE, Relation

log = logging.getLogger(__name__)

HOUR = "_hour"
PARENT_TIME = "_parent_time"


class BackfillFailed(RuntimeError):
    """Raised after a run in which some hours failed; the ledger says which."""

    def __init__(self, ledger: DataFrame, failed: int):
        super().__init__(f"{failed} hour(s) failed; see the run ledger")
        self.ledger = ledger
        self.failed = failed


@dataclass(frozen=True)
class Targets:
    """Where a backfill writes: the child archive, the parent archive and the run ledger."""

    children: str
    parents: str
    ledger: str | None = None


def child_schema(rel: Relation):
    return archive_schema_of(rel.child.schema, rel.child.renames)


def parent_schema(rel: Relation, round_doubles: bool):
    return archive_schema_of(rel.parent.schema, rel.parent.renames, rel.parent.rounded if round_doubles else ())


def window_parents(parents: DataFrame, rel: Relation, start, end, hours: DataFrame | None = None) -> DataFrame:
    """Parents created in ``[start, end)`` with their local hour; ``hours`` (``window_start`` values) restricts them."""
    p = in_range(parents, rel.parent.time_col, start, end).withColumn(HOUR, hour_start(rel.parent.time_col))
    if hours is not None:
        hour_set, _ = bounded_broadcast(hours.select(F.col("window_start").alias(HOUR)))
        p = p.join(hour_set, HOUR, "left_semi")
    return p


def family_rows(parents: DataFrame, children: DataFrame, rel: Relation, start, end,
                hours: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(parents created in ``[start, end)``, their children tagged with the parent's time and hour).

    ``hours`` (a table of ``window_start`` values) restricts both to those parent hours.
    """
    p = window_parents(parents, rel, start, end, hours)
    side, _ = bounded_broadcast(
        p.select(F.col(rel.parent.key).alias(rel.foreign_key), F.col(rel.parent.time_col).alias(PARENT_TIME), HOUR)
    )
    c = children.join(side, rel.foreign_key, "inner")
    return p, c


def _required_broken(rel: Relation) -> F.Column:
    cond = F.lit(False)
    for col in rel.child.required:
        cond = cond | F.col(col).isNull()
    return cond


def child_hour_stats(children_tagged: DataFrame, rel: Relation) -> DataFrame:
    """Per parent hour: children and children breaking a required column."""
    return children_tagged.groupBy(HOUR).agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        F.sum(F.when(_required_broken(rel), 1).otherwise(0)).cast("long").alias("_broken"),
    )


def write_children(children_tagged: DataFrame, rel: Relation, target: str, zone: str = LOCAL_ZONE,
                   reject_broken: bool = True) -> DataFrame:
    """Write children (tagged by :func:`family_rows`) into the child archive by key.

    Children that break a required column are left out; without
    ``reject_broken`` only the key is required.
    """
    rows, required = children_tagged, [rel.child.key]
    if reject_broken:
        rows, required = rows.where(~_required_broken(rel)), list(rel.child.required)
    shaped = archive_shape(rows, rel.child, zone=zone, date_from=PARENT_TIME)
    guarded = require_not_null(shaped, required, context=f"{rel.child.name} archive")
    return replace_rows(guarded, target, rel.child.key, child_schema(rel))


def write_parents(parents_window: DataFrame, rel: Relation, target: str, round_doubles: bool,
                  zone: str = LOCAL_ZONE) -> DataFrame:
    """Write parents into the parent archive by key; ``round_doubles`` narrows the spec's rounded columns."""
    shaped = archive_shape(parents_window, rel.parent, round_doubles=round_doubles, zone=zone)
    required = [rel.parent.archive_name(c) for c in rel.parent.required]
    guarded = require_not_null(shaped, required, context=f"{rel.parent.name} archive")
    return replace_rows(guarded, target, rel.parent.key, parent_schema(rel, round_doubles))


def _ledger_part(spine: DataFrame, name: str, counts: DataFrame, hours: DataFrame | None, can_fail: bool) -> DataFrame:
    if hours is not None:
        spine = spine.join(hours.select("window_start"), "window_start", "left_semi")
    j = spine.join(counts.withColumnRenamed(HOUR, "window_start"), "window_start", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    rejected = F.coalesce(F.col("_broken"), F.lit(0)) if can_fail else F.lit(0)
    broken = rejected > 0
    return j.select(
        F.lit(name).alias("table_name"), "window_start", "window_end",
        F.when(broken, "failed").when(rows == 0, "empty").otherwise("ok").alias("status"),
        F.when(broken, F.lit(0)).otherwise(rows).cast("long").alias("rows_written"),
        rejected.cast("long").alias("rows_rejected"),
    )


def ledger_rows(spark, rel: Relation, start, end, parent_counts: DataFrame | None, child_stats: DataFrame | None,
                hours: dict[str, DataFrame] | None = None) -> DataFrame:
    """The run ledger for the hours of ``[start, end)`` of the tables that were copied.

    A child hour is ``failed`` when it holds a row breaking a required
    column (it then counts no rows, as it has to be copied again), ``empty``
    without rows, else ``ok``. ``rows_rejected`` counts the rows that broke a column.
    """
    spine = hour_spine(spark, start, end).select("window_start", "window_end")
    hours = hours or {}
    parts = []
    if child_stats is not None:
        parts.append(_ledger_part(spine, rel.child.ledger_name, child_stats, hours.get(rel.child.ledger_name), True))
    if parent_counts is not None:
        parts.append(_ledger_part(spine, rel.parent.ledger_name, parent_counts, hours.get(rel.parent.ledger_name), False))
    result = parts[0]
    for more in parts[1:]:
        result = result.unionByName(more)
    return result


def backfill(parents: DataFrame, children: DataFrame, rel: Relation, start, end, targets: Targets,
             copy_children: bool = True, copy_parents: bool = True, round_doubles: bool = False,
             zone: str = LOCAL_ZONE, hours: dict[str, DataFrame] | None = None,
             raise_on_failure: bool = False) -> DataFrame:
    """Copy the family of parents created in ``[start, end)``: children first, then parents.

    ``hours`` optionally maps a ledger table name (``'result'``/``'workflow'``)
    to the parent hours to copy for it (e.g. only pending hours). Returns the
    staged run ledger with the number of rejected children per hour; without
    that number it is appended to ``targets.ledger`` after both tables are
    written. With ``raise_on_failure`` a run with failed hours raises :class:`BackfillFailed` after
    writing everything else.
    """
    spark = parents.sparkSession
    hours = hours or {}
    child_stats = parent_counts = None
    if copy_children:
        _, tagged = family_rows(parents, children, rel, start, end, hours.get(rel.child.ledger_name))
        child_stats = staged(child_hour_stats(tagged, rel))
        write_children(tagged, rel, targets.children, zone)
        broken = child_stats.where(F.col("_broken") > 0).agg(F.count(F.lit(1)), F.sum("_broken")).first()
        if broken[0]:
            log.warning("%d hour(s) failed: %d row(s) of %s rejected", broken[0], broken[1], rel.child.name)
    if copy_parents:
        p = staged(window_parents(parents, rel, start, end, hours.get(rel.parent.ledger_name)))
        write_parents(p.drop(HOUR), rel, targets.parents, round_doubles, zone)
        parent_counts = p.groupBy(HOUR).agg(F.count(F.lit(1)).cast("long").alias("_rows"))
    ledger = staged(ledger_rows(spark, rel, start, end, parent_counts, child_stats, hours))
    if targets.ledger:
        ledger.drop("rows_rejected").write.mode("append").parquet(targets.ledger)
    if raise_on_failure:
        failed_n = ledger.where(F.col("status") == "failed").count()
        if failed_n:
            raise BackfillFailed(ledger, failed_n)
    return ledger
