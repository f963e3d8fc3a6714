"""One table of all children, live or archived, each with its parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.times import instant_to_local
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.spec import ARCHIVE_DATE, Relation, TableSpec

SOURCE, ARCHIVE = "source", "archive"


def _source_value(spec: TableSpec, column: str) -> Column:
    """An archive column as the source shows it: its name and wall-clock times."""
    value = F.col(spec.archive_name(column))
    return (instant_to_local(value) if column in spec.time_columns else value).alias(column)


def live_or_archived(source: DataFrame, archive: DataFrame, spec: TableSpec, columns: list[str], origin: str) -> DataFrame:
    """``columns`` of every key of either table, once, and where the row came from (``origin``).

    The source comes first. Of a key's archive copies one is taken whole: the
    one under the latest date, among those the greatest, so that every run takes the same. Source rows are not shuffled.
    """
    live, _ = bounded_broadcast(source.select(spec.key))
    copy = F.struct(ARCHIVE_DATE, *(spec.archive_name(c) for c in columns))
    gone = archive.join(live, spec.key, "left_anti").groupBy(spec.key).agg(F.max(copy).alias("_copy"))
    once = gone.select("_copy.*").select(*(_source_value(spec, c) for c in columns), F.lit(ARCHIVE).alias(origin))
    return source.select(*columns, F.lit(SOURCE).alias(origin)).unionByName(once)


def unify(sources: tuple[DataFrame, DataFrame], archives: tuple[DataFrame, DataFrame], rel: Relation,
          parent_columns: dict[str, str], target: str) -> DataFrame:
    """Write all children with ``parent_columns`` (parent column: name in the result) of their parent to ``target``.

    Both pairs are ``(parents, children)``. ``origin`` and ``job_origin`` say
    whether the child and the parent came from the source or the archive; a
    child without a parent keeps its row.
    """
    children = live_or_archived(sources[1], archives[1], rel.child, rel.child.columns, "origin")
    # Written first: a join of two plain shuffles lets adaptive execution split the children of a hot parent.
    parents = staged(live_or_archived(sources[0], archives[0], rel.parent, [rel.parent.key, *parent_columns], "job_origin"))
    parents = parents.select(F.col(rel.parent.key).alias("_parent"), *(F.col(c).alias(n) for c, n in parent_columns.items()), "job_origin")
    parents, _ = bounded_broadcast(parents)
    joined = children.join(parents, F.col(rel.foreign_key) == F.col("_parent"), "left").drop("_parent")
    joined.write.parquet(target)
    return children.sparkSession.read.parquet(target)
