"""Daily row counts of both source tables, kept current from their change logs.

Both logs run through one stream, so a batch may hold changes of either table
in any order. Each batch stores what it changed, in a folder of its own:

* ``parents``   key, ``_seq`` and the day it counts on (NULL: nowhere),
* ``children``  key, ``_seq`` and the parent it belongs to (NULL: deleted),
* ``family``    per parent, how many children came and went,
* ``counts``    per table and day, how many rows came and went.

A parent that appears, disappears or changes its day takes all its children
along; their number is known from ``family``, so no child is read for it. A
batch that runs again after a failure reads the state before it and writes the
same folder once more. Every :data:`FOLD`-th batch stores the whole state instead
of its changes, so none reads more than :data:`FOLD` folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowage.operators.changelog import DELETE, OP, SEQ
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.archive import latest_per_key
from stowage.sources.tables import read_partitioned
from stowage.spec import Relation

FOLD = 50

_PARENTS = "key string, _seq long, day date"
_CHILDREN = "key string, _seq long, parent string"
_FAMILY = "parent string, change long"
_COUNTS = "table string, day date, change long"


def change_events(parents: DataFrame, children: DataFrame, rel: Relation) -> DataFrame:
    """One stream of both change logs, with the columns that counting needs."""
    return parents.select(
        F.lit(True).alias("is_parent"), SEQ, OP, F.col(rel.parent.key).alias("key"),
        F.col(rel.parent.time_col).cast("date").alias("day"), F.lit(None).cast("string").alias("parent"),
    ).unionByName(
        children.select(
            F.lit(False).alias("is_parent"), SEQ, OP, F.col(rel.child.key).alias("key"),
            F.lit(None).cast("date").alias("day"), F.col(rel.foreign_key).alias("parent"),
        )
    )


class _State:
    """What earlier batches stored."""

    def __init__(self, spark: SparkSession, folder: str, batch: int):
        self.spark, self.folder, self.batch = spark, folder, batch
        self.full = max(batch - 1, 0) // FOLD * FOLD  # the last batch that stored everything

    def read(self, name: str, schema: str) -> DataFrame:
        empty = self.spark.createDataFrame([], schema)
        stored = read_partitioned(self.spark, f"{self.folder}/{name}", self.spark.createDataFrame([], f"{schema}, batch int").schema)
        return empty if stored is None else stored.where(F.col("batch").between(self.full, self.batch - 1)).drop("batch")

    def write(self, name: str, schema: str, changes: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        if self.batch % FOLD == 0:
            changes = fold(self.read(name, schema).unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={self.batch}")


def _changed(new: DataFrame, state: DataFrame, value: str) -> DataFrame:
    """Rows of ``new`` later than what ``state`` holds of their key, with the state's ``value`` as ``old``."""
    keys, _ = bounded_broadcast(new.select("key"))
    old = latest_per_key(state.join(keys, "key", "left_semi"), "key", SEQ).select("key", F.col(SEQ).alias("_old_seq"), F.col(value).alias("old"))
    return staged(new.join(old, "key", "left").where("_old_seq IS NULL OR _seq > _old_seq").drop("_old_seq"))


def _moves(changes: DataFrame, to: str, what: str, number: str = "1") -> DataFrame:
    """Each row of ``changes`` leaves ``old`` and arrives at ``to``; NULL is nowhere. Summed per place."""
    moved = changes.select(F.expr(f"inline(array(struct(old AS {what}, -1L * {number} AS change), struct({to} AS {what}, 1L * {number} AS change)))"))
    return moved.where(f"{what} IS NOT NULL").groupBy(what).agg(F.sum("change").alias("change")).where("change != 0")


def counts_applier(folder: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that takes in one batch of :func:`change_events`."""

    def apply(batch: DataFrame, number: int) -> None:
        state = _State(batch.sparkSession, folder, number)
        exists = F.col(OP) != DELETE
        events = batch.where("key IS NOT NULL").select("is_parent", SEQ, "key", *(F.when(exists, F.col(c)).alias(c) for c in ("day", "parent")))
        parents = latest_per_key(events.where("is_parent").select("key", SEQ, "day"), "key", SEQ)
        children = latest_per_key(events.where("NOT is_parent").select("key", SEQ, "parent"), "key", SEQ)
        known, family = state.read("parents", _PARENTS), state.read("family", _FAMILY)
        parents = _changed(staged(parents), known, "day")
        children = _changed(staged(children), state.read("children", _CHILDREN), "parent")
        moved = staged(_moves(children, "parent", "parent"))

        # Every parent that changed or whose children did: its day and number of children, before and after.
        touched = staged(parents.select("key").union(moved.select("parent")).distinct())
        keys, _ = bounded_broadcast(touched)
        day_before = latest_per_key(known.join(keys, "key", "left_semi"), "key", SEQ).select("key", F.col("day").alias("old"))
        had = family.withColumnRenamed("parent", "key").join(keys, "key", "left_semi").groupBy("key").agg(F.sum("change").alias("had"))
        families = (
            touched.join(day_before, "key", "left")
            .join(had, "key", "left")
            .join(moved.withColumnRenamed("parent", "key"), "key", "left")
            .join(parents.select("key", "day", F.lit(True).alias("moved")), "key", "left")
            .select(
                "old", F.when(F.col("moved"), F.col("day")).otherwise(F.col("old")).alias("day"),
                F.coalesce("had", F.lit(0)).alias("had"), F.coalesce("change", F.lit(0)).alias("came"),
            )
        )
        left = families.selectExpr("old AS day", "-had AS change")
        arrived = families.selectExpr("day", "had + came AS change")
        child_counts = left.unionByName(arrived).where("day IS NOT NULL").groupBy("day").agg(F.sum("change").alias("change")).where("change != 0")
        counts = _moves(parents, "day", "day").select(F.lit("workflow").alias("table"), "day", "change")
        counts = staged(counts.unionByName(child_counts.select(F.lit("result").alias("table"), "day", "change")).coalesce(1))

        state.write("parents", _PARENTS, parents.select("key", SEQ, "day"), lambda all: latest_per_key(all, "key", SEQ))
        state.write("children", _CHILDREN, children.select("key", SEQ, "parent"), lambda all: latest_per_key(all, "key", SEQ))
        state.write("family", _FAMILY, moved, lambda all: all.groupBy("parent").agg(F.sum("change").alias("change")))
        state.write("counts", _COUNTS, counts, lambda all: all.groupBy("table", "day").agg(F.sum("change").alias("change")))

    return apply


def run_counts(events: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Take in all changes that are there, from where ``checkpoint`` left off, and wait for the end."""
    query = events.writeStream.foreachBatch(counts_applier(folder)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``table``, ``day`` and ``row_count`` for each table and day with rows."""
    stored = read_partitioned(spark, f"{folder}/counts")
    last = None if stored is None else stored.agg(F.max("batch")).first()[0]
    counts = _State(spark, folder, 0 if last is None else last + 1).read("counts", _COUNTS)
    return counts.groupBy("table", "day").agg(F.sum("change").alias("row_count")).where("row_count > 0")
