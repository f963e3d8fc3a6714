"""Making an archive agree with its source again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.archive import replace_rows
from stowage.sources.tables import read_partitioned


def repair_archive(expected: DataFrame, target: str, key: str) -> DataFrame:
    """Store each row of ``expected`` (archive shape, unique keys) exactly once and as given.

    Returns the repaired keys: ``key`` and ``action``, which is ``added`` (no
    copy was stored), ``replaced`` (a stored copy differed in some column) or
    ``deduplicated`` (several copies, all right). Rows of other keys stay as
    they are, and so do keys stored once and right.
    """
    spark = expected.sparkSession
    expected = staged(expected)
    stored = read_partitioned(spark, target, expected.schema)
    if stored is None:
        stored = spark.createDataFrame([], expected.schema)
    copies = stored.select(F.struct(*expected.columns).alias("_copy"))
    same = reduce(lambda a, b: a & b, [F.col(f"_copy.{c}").eqNullSafe(F.col(c)) for c in expected.columns])
    found = expected.join(copies, F.col(f"_copy.{key}") == F.col(key), "left").groupBy(key).agg(
        F.count("_copy").alias("_copies"), F.count_if(F.col("_copy").isNotNull() & ~same).alias("_wrong")
    )
    action = F.when(F.col("_copies") == 0, "added").when(F.col("_wrong") > 0, "replaced").when(F.col("_copies") > 1, "deduplicated")
    repairs = staged(found.select(F.col(key).alias("key"), action.alias("action")).where("action IS NOT NULL"))
    keys, _ = bounded_broadcast(repairs.select(F.col("key").alias(key)))
    replace_rows(expected.join(keys, key, "left_semi"), target, key, expected.schema)
    return repairs
