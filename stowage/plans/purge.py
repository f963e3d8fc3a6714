"""Purge: delete expired parents and their children from the source, children first.

The key set is fixed once (staged), so both deletes act on the same
parents even if the source changes or an executor is lost in between. The
children are deleted first, then the parents; orphans, children of other
parents and parents without a creation time are never touched. On a
day-partitioned store only the days holding deleted rows are rewritten. Each
run returns one row per deleted row: ``table, key, workflow_id``.

Options beyond a plain range:

* ``dry_run``: return what would be deleted, change nothing;
* :func:`archived_families`: keep only parents whose row and every child
  are present in the archives;
* :func:`aged_keys` / :func:`expired_before`: the retention day, or every
  day before the horizon that earlier purges missed.

Children whose parent is gone (or never named one) are outside every
cascading purge; :func:`archived_orphans` and :func:`purge_children` delete
those, by child key, once the child archive holds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.times import aged_window, midnight, wall_time
from stowage.operators.selection import bounded_broadcast, in_range, keep_children_of, orphans
from stowage.session import staged
from stowage.sources.jdbc import delete_in_statement, execute_in_transaction, identifier_quoter
from stowage.sources.store import DAY, ParquetStore
from stowage.spec import Relation


def keys_in_range(parents: DataFrame, rel: Relation, start, end) -> DataFrame:
    """Parent keys created in ``[start, end)``."""
    return in_range(parents, rel.parent.time_col, start, end).select(rel.parent.key)


def aged_keys(parents: DataFrame, rel: Relation, as_of, retention_days: int) -> DataFrame:
    """Parent keys of the one day that turned ``retention_days`` old at ``as_of``."""
    start, end = aged_window(as_of, retention_days)
    return keys_in_range(parents, rel, start, end)


def expired_before(parents: DataFrame, rel: Relation, as_of, retention_days: int) -> DataFrame:
    """Parent keys created before ``midnight(as_of) - retention_days`` (every missed day)."""
    horizon = midnight(as_of) - dt.timedelta(days=retention_days)
    return parents.where(F.col(rel.parent.time_col) < wall_time(horizon)).select(rel.parent.key)


def archived_families(candidates: DataFrame, children: DataFrame, parent_archive: DataFrame,
                      child_archive: DataFrame, rel: Relation) -> DataFrame:
    """Candidate parent keys whose parent row and every child are in the archives."""
    pk, ck = rel.parent.key, rel.child.key
    # The archives are the large sides: each is filtered in place by a
    # size-checked candidate key set instead of being shuffled whole.
    cands, _ = bounded_broadcast(staged(candidates.select(pk).distinct()))
    in_parent_archive = parent_archive.select(pk).join(cands, pk, "left_semi").distinct()
    their_children = staged(keep_children_of(children.select(ck, rel.foreign_key), in_parent_archive, rel))
    kid_keys, _ = bounded_broadcast(their_children.select(ck))
    archived = child_archive.select(ck).join(kid_keys, ck, "left_semi").distinct()
    unarchived = their_children.join(archived, ck, "left_anti").select(F.col(rel.foreign_key).alias(pk))
    return in_parent_archive.join(unarchived, pk, "left_anti")


def archived_orphans(children: DataFrame, parents: DataFrame, child_archive: DataFrame, rel: Relation) -> DataFrame:
    """Keys of children whose parent is missing or NULL and whose row is stored in the child archive."""
    ck = rel.child.key
    lost, _ = bounded_broadcast(staged(orphans(children.select(ck, rel.foreign_key), parents, rel).select(ck)))
    return child_archive.select(ck).join(lost, ck, "left_semi").distinct()


def purge_children(store: ParquetStore, rel: Relation, child_keys: DataFrame, dry_run: bool = False) -> DataFrame:
    """Delete the children ``child_keys`` (by child key) from ``store``; parents are not touched.

    Returns the staged deleted rows ``table, key, workflow_id`` (what would
    be deleted, with ``dry_run``).
    """
    ck = rel.child.key
    fixed = staged(child_keys.select(ck).distinct())
    deleted = staged(store.read(rel.child.name).join(fixed, ck, "left_semi").select(
        F.lit(rel.child.name).alias("table"), F.col(ck).alias("key"), F.col(rel.foreign_key).alias("workflow_id"),
        store.day_of(rel.child.name).alias(DAY),
    ))
    if not dry_run:
        store.delete_matching(rel.child.name, ck, fixed, _days(deleted, rel.child.name))
    return deleted.drop(DAY)


def _days(deleted: DataFrame, table: str) -> list:
    """The days under which the deleted rows of ``table`` are stored."""
    return [r[0] for r in deleted.where(F.col("table") == table).select(DAY).distinct().collect()]


def doomed_rows(store: ParquetStore, keys: DataFrame, rel: Relation) -> DataFrame:
    """The rows a cascading delete of ``keys`` removes: ``table, key, workflow_id`` and the day each is stored under."""
    parents, children = store.read(rel.parent.name), store.read(rel.child.name)
    kids = keep_children_of(children, keys, rel).select(
        F.lit(rel.child.name).alias("table"), F.col(rel.child.key).alias("key"),
        F.col(rel.foreign_key).alias("workflow_id"), store.day_of(rel.child.name).alias(DAY),
    )
    parent_keys, _ = bounded_broadcast(keys.select(rel.parent.key))
    pars = parents.join(parent_keys, rel.parent.key, "left_semi").select(
        F.lit(rel.parent.name).alias("table"), F.col(rel.parent.key).alias("key"),
        F.col(rel.parent.key).alias("workflow_id"), store.day_of(rel.parent.name).alias(DAY),
    )
    return kids.unionByName(pars)


def purge(store: ParquetStore, rel: Relation, keys: DataFrame, dry_run: bool = False) -> DataFrame:
    """Delete the parents ``keys`` and their children from ``store``; children first.

    Returns the staged deleted rows (what would be deleted, with ``dry_run``).
    Each table is scanned once to find them; only the days that they lie in are
    read again.
    """
    fixed = staged(keys.select(rel.parent.key).distinct())
    deleted = staged(doomed_rows(store, fixed, rel))
    if not dry_run:
        store.delete_matching(rel.child.name, rel.foreign_key, fixed, _days(deleted, rel.child.name))
        store.delete_matching(rel.parent.name, rel.parent.key, fixed, _days(deleted, rel.parent.name))
    return deleted.drop(DAY)


def purge_jdbc(keys: DataFrame, rel: Relation, url: str, parent_table: str, child_table: str,
               stage_table: str, properties: dict | None = None) -> tuple[int, int]:
    """Purge parents ``keys`` and their children from the operational database in one transaction.

    The key set is written by the executors to ``stage_table``; Spark's
    driver process then deletes the children and the parents with one
    statement each, children first, and commits both together. Returns
    ``(children deleted, parents deleted)``.
    """
    spark = keys.sparkSession
    props = dict(properties or {})
    pk = rel.parent.key
    keys.select(pk).distinct().write.mode("overwrite").jdbc(url, stage_table, properties=props)
    quote = identifier_quoter(spark, url)
    kids, pars = execute_in_transaction(spark, url, [
        delete_in_statement(child_table, rel.foreign_key, stage_table, pk, quote),
        delete_in_statement(parent_table, pk, stage_table, pk, quote),
    ], props)
    return kids, pars
