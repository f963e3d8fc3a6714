"""Merging the many small files that frequent appends leave in a partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.session import staged
from stowage.spec import ARCHIVE_DATE

# A partition above this size is kept in several files of about this size.
FILE_BYTES = 512 * 1024 * 1024


def partition_files(spark: SparkSession, target: str, partition_col: str = ARCHIVE_DATE) -> DataFrame:
    """Data files of each partition: ``<partition_col>, files, bytes, smallest``. No file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(target)
    return files.groupBy(F.col(partition_col).cast("date").alias(partition_col)).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.min("length").alias("smallest"))


def _digest(rows: DataFrame, partition_col: str) -> dict:
    """Row count and hash sums of each partition; equal for equal rows in any order, repeats counted."""
    cells = [c for f in rows.columns for c in (F.col(f), F.col(f).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(n), *cells).cast("decimal(38,0)")) for n in range(2)]
    return {r[0]: tuple(r[1:]) for r in rows.groupBy(partition_col).agg(F.count(F.lit(1)), *sums).collect()}


def compact(spark: SparkSession, target: str, schema: T.StructType, key: str, partition_col: str = ARCHIVE_DATE,
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition into one, or into several of about ``file_bytes`` where it is larger.

    Partitions in one file, and large ones without small files, are not
    rewritten. The merged rows are compared with the stored ones before they
    take their place; a difference raises an error and leaves the archive as it was. Returns
    ``<partition_col>, files`` of the partitions rewritten, with the files each had.
    """
    found = partition_files(spark, target, partition_col)
    scattered = found.where((F.col("files") > 1) & ((F.col("bytes") <= file_bytes) | (F.col("smallest") < file_bytes / 4)))
    # One row per partition: as many as the archive has days.
    days = scattered.orderBy(partition_col).collect()
    plan, first = [], 0
    for day in days:
        pieces = max(1, day["bytes"] // file_bytes)
        plan.append((day[partition_col], day["files"], first, pieces))
        first += pieces
    rewritten = spark.createDataFrame(plan, f"{partition_col} date, files long, _first long, _pieces long")
    if plan:
        places = F.broadcast(rewritten.withColumnRenamed(partition_col, "_day").drop("files"))
        stored = spark.read.schema(schema).parquet(target).join(places, F.col(partition_col).eqNullSafe(F.col("_day")))
        # Each file to be written is one task's rows.
        task = (F.col("_first") + F.pmod(F.xxhash64(key), F.col("_pieces"))).cast("int")
        merged = staged(stored.repartitionById(first, task).select(*schema.fieldNames()))
        if _digest(merged, partition_col) != _digest(stored.select(*schema.fieldNames()), partition_col):
            raise RuntimeError(f"merged rows differ from those stored in {target}; nothing was replaced")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target)
    return rewritten.select(partition_col, "files")
