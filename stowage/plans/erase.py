"""Erasing families of rows from every table that keeps them: sources, archives and change logs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.selection import bounded_broadcast, keep_children_of
from stowage.session import staged
from stowage.sources.archive import Holding, replace_keys
from stowage.spec import Relation


def _all_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts).distinct()


def keys_to_erase(parents: list[DataFrame], children: list[DataFrame], rel: Relation, column: str, value) -> tuple[DataFrame, DataFrame]:
    """Keys of the parents that have ``value`` in ``column`` in any row of any table, and of all their children.

    A child belongs to every parent that one of its rows names.
    """
    owned = staged(_all_of([p.where(F.col(column) == F.lit(value)).select(rel.parent.key) for p in parents]).where(F.col(rel.parent.key).isNotNull()))
    return owned, staged(_all_of([keep_children_of(c.select(rel.child.key, rel.foreign_key), owned, rel).select(rel.child.key) for c in children]))


def erase(spark: SparkSession, holding: Holding, key: str, keys: DataFrame) -> DataFrame:
    """Delete every row of ``keys`` from a table; returns ``table, key, row_count`` of the keys it held.

    Only partitions that hold such rows are rewritten. Repeating the call is harmless.
    """
    keyset, _ = bounded_broadcast(keys.select(key))
    held = staged(holding.read(spark).join(keyset, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("row_count")))
    replace_keys(held, spark.createDataFrame([], holding.schema), holding.path, key, holding.schema, holding.partition_col)
    return held.select(F.lit(holding.name).alias("table"), F.col(key).alias("key"), "row_count")


def erase_families(spark: SparkSession, parents: list[Holding], children: list[Holding], rel: Relation, column: str, value, keys_path: str) -> DataFrame:
    """Erase all parents that ever had ``value`` in ``column``, and their children; ``table, key, row_count``.

    The keys are added to those at ``keys_path`` before anything is deleted: once some
    tables are rewritten, the others may no longer show whose rows they hold.
    After a failure, the same call finishes the work.
    """
    owned, born = keys_to_erase([h.read(spark) for h in parents], [h.read(spark) for h in children], rel, column, value)
    for spec, keys in ((rel.parent, owned), (rel.child, born)):
        keys.write.mode("append").parquet(f"{keys_path}/{spec.name}")
    owned, born = (staged(spark.read.parquet(f"{keys_path}/{spec.name}").distinct()) for spec in (rel.parent, rel.child))
    due = [(h, rel.child.key, born) for h in children] + [(h, rel.parent.key, owned) for h in parents]
    # With the keys fixed, the tables are independent: rewrite them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(due)) as pool:
        erased = list(pool.map(lambda x: erase(spark, *x), due))
    return reduce(DataFrame.unionByName, erased)
