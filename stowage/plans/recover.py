"""Archiving rows that the source deleted before any copy reached the archives.

The change logs still hold their last image. Only keys are compared to find
the lost rows; images are read for those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.changelog import SEQ, after_images, latest_images
from stowage.operators.conform import archive_shape
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.archive import append_by_name
from stowage.spec import ARCHIVE_DATE, Relation, TableSpec

_PARENT_TIME = "_parent_time"


def lost_rows(changes: DataFrame, source: DataFrame, archive: DataFrame, spec: TableSpec) -> DataFrame:
    """The last image of each key that the log knows but neither the source nor the archive holds.

    ``_seq`` and the columns of ``spec``; keys without an insert or update-after row are left out.
    """
    keys = after_images(changes).select(spec.key).distinct()
    for held in (source, archive):
        keys = keys.join(held.select(spec.key), spec.key, "left_anti")
    lost, _ = bounded_broadcast(staged(keys))
    return latest_images(changes.join(lost, spec.key, "left_semi").select(*changes.columns), spec.key).select(SEQ, *spec.columns)


def with_parent_time(children: DataFrame, parent_changes: DataFrame, rel: Relation) -> DataFrame:
    """Add the creation time in the last image of each child's parent as ``_parent_time``; NULL where none is logged."""
    named, _ = bounded_broadcast(staged(children.select(F.col(rel.foreign_key).alias(rel.parent.key)).distinct()))
    log = after_images(parent_changes).join(named, rel.parent.key, "left_semi")
    times = log.groupBy(rel.parent.key).agg(F.max_by(rel.parent.time_col, SEQ).alias(_PARENT_TIME))
    times, _ = bounded_broadcast(staged(times.withColumnRenamed(rel.parent.key, rel.foreign_key)))
    return children.join(times, rel.foreign_key, "left")


def recover(lost: DataFrame, target: str, spec: TableSpec, date_from: str) -> DataFrame:
    """Add ``lost`` rows to the archive at ``target``, under the local date of ``date_from``.

    Returns ``key, _seq, archive_date`` of all lost rows. Those without a date
    have no place in the archive and are only listed. Stored rows are not touched.
    """
    rows = staged(archive_shape(lost, spec, date_from=date_from, keep=(SEQ,)))
    dated = rows.where(F.col(ARCHIVE_DATE).isNotNull()).drop(SEQ)
    append_by_name(dated, target, dated.schema)
    return rows.select(F.col(spec.key).alias("key"), SEQ, ARCHIVE_DATE)


def recover_family(parent_tables: tuple[DataFrame, DataFrame, DataFrame], child_tables: tuple[DataFrame, DataFrame, DataFrame],
                   rel: Relation, parent_target: str, child_target: str) -> tuple[DataFrame, DataFrame]:
    """Recover lost parents and children; both are given as ``(change log, source, archive)``.

    The archives are those stored at the two targets. A second run adds nothing.
    """
    parents = recover(lost_rows(*parent_tables, rel.parent), parent_target, rel.parent, rel.parent.time_col)
    children = staged(lost_rows(*child_tables, rel.child))
    return parents, recover(with_parent_time(children, parent_tables[0], rel), child_target, rel.child, _PARENT_TIME)
