"""Putting a source table back to what its change log held before a given moment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.times import wall_time
from stowage.operators.changelog import DELETE, OP, SEQ, TS, UPDATE_BEFORE
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.archive import latest_per_key
from stowage.sources.store import ParquetStore
from stowage.spec import TableSpec


def earlier_states(changes: DataFrame, key: str, moment) -> DataFrame:
    """The keys changed at or after ``moment``, each with the ``_seq`` of the image it had before.

    ``_seq`` is NULL for a key that did not exist then. Replayed and late rows make no difference.
    """
    before = F.when((F.col(TS) < wall_time(moment)) & (F.col(OP) != UPDATE_BEFORE), F.col(SEQ))
    per_key = changes.groupBy(key).agg(F.max(TS).alias("_last"), F.max_by(OP, before).alias("_was"), F.max(before).alias("_before"))
    existed = F.when(F.col("_was") != DELETE, F.col("_before"))
    return per_key.where(F.col("_last") >= wall_time(moment)).select(key, existed.alias(SEQ))


def undo_changes(store: ParquetStore, changes: DataFrame, spec: TableSpec, moment) -> DataFrame:
    """Undo what happened to a stored table since ``moment``; returns ``key, action, _seq``.

    Each key changed since then gets its earlier image back, or goes if it did
    not exist: ``inserted`` (the table lacked it), ``updated`` (some column
    differed, or it was stored repeatedly) or ``deleted``. Keys that are right already are neither
    returned nor rewritten, so a second run changes nothing.

    Keys are judged on the log's narrow columns first; only the images that go
    back are read whole.
    """
    states = staged(earlier_states(changes, spec.key, moment))
    wanted, _ = bounded_broadcast(states.where(F.col(SEQ).isNotNull()).select(SEQ))
    # A replayed image is there more than once.
    images = staged(latest_per_key(changes.join(wanted, SEQ, "left_semi").select(SEQ, *spec.columns), spec.key, SEQ))

    touched, _ = bounded_broadcast(states.select(spec.key))
    stored = store.read(spec.name).join(touched, spec.key, "left_semi").select(F.struct(*spec.columns).alias("_stored"))
    same = reduce(lambda a, b: a & b, [F.col(f"_stored.{c}").eqNullSafe(F.col(f"_image.{c}")) for c in spec.columns])
    pairs = images.select(SEQ, F.struct(*spec.columns).alias("_image")).join(
        stored, F.col(f"_image.{spec.key}") == F.col(f"_stored.{spec.key}"), "full")
    found = pairs.groupBy(F.coalesce(f"_image.{spec.key}", f"_stored.{spec.key}").alias("key")).agg(
        F.max(SEQ).alias(SEQ), F.count("_stored").alias("_copies"), F.count_if(F.coalesce(same, F.lit(False))).alias("_right"))
    action = (F.when(F.col(SEQ).isNull(), "deleted").when(F.col("_copies") == 0, "inserted")
              .when((F.col("_copies") > 1) | (F.col("_right") == 0), "updated"))
    undone = staged(found.select("key", action.alias("action"), SEQ).where("action IS NOT NULL"))

    back, _ = bounded_broadcast(undone.select(F.col("key").alias(spec.key)))
    store.replace(spec.name, spec.key, undone.select("key"), staged(images.join(back, spec.key, "left_semi").select(*spec.columns)))
    return undone
