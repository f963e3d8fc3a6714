"""Archive sinks on partitioned Parquet.

Every writer that replaces data first stages its output in the checkpoint
folder (:func:`stowage.session.staged`), so it never overwrites a folder the
same plan is still reading, and a lost executor cannot make the two halves
of a rewrite disagree.

* :func:`append_by_name`   add rows, columns matched by name
* :func:`insert_by_position` add rows, the n-th value into the n-th column
* :func:`replace_rows`     write a batch so each of its keys is stored once
* :func:`replace_keys`     put new rows, or none, in place of all rows of some keys
* :func:`merge_latest`     keyed upsert: per key the row with the highest order value wins
* :func:`overwrite_table`  replace a whole table by a staged DataFrame
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.tables import read_partitioned
from stowage.spec import ARCHIVE_DATE


@dataclass(frozen=True)
class Holding:
    """A partitioned Parquet table that keeps rows of one kind."""

    name: str
    path: str
    schema: T.StructType
    partition_col: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def _partition_filter(col: str, values: list) -> F.Column:
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(col).isNull()
    return cond


def _write(df: DataFrame, path: str, mode: str, partition_col: str | None, dynamic: bool = False, arranged: bool = False) -> None:
    """Write ``df``. Unless ``arranged`` already, rows are dealt out by partition first.

    Adaptive execution then merges small partitions into one task each and
    splits large ones, so the number of files follows the data, not the
    number of tasks times the number of days.
    """
    if partition_col and not arranged:
        df = df.hint("rebalance", partition_col)
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_by_name(df: DataFrame, target: str, schema: T.StructType, partition_col: str | None = ARCHIVE_DATE) -> None:
    """Append rows to ``target``, matching columns by name whatever their order."""
    _write(conform_to(df, schema), target, "append", partition_col)


def insert_by_position(df: DataFrame, target: str, schema: T.StructType, partition_col: str | None = ARCHIVE_DATE) -> None:
    """Append rows to ``target``, the n-th selected value into the n-th target column.

    Names of ``df`` are ignored, as in ``INSERT INTO t SELECT ...``; the
    column counts must agree.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"insert of {len(df.columns)} columns into a table of {len(schema.fields)}")
    renamed = df.toDF(*[f.name for f in schema.fields])
    _write(conform_to(renamed, schema), target, "append", partition_col)


def overwrite_table(df: DataFrame, target: str, partition_col: str | None = None) -> None:
    """Replace a whole table by ``df``, staging it first so ``df`` may read ``target``."""
    _write(staged(df), target, "overwrite", partition_col)


def replace_rows(
    batch: DataFrame,
    target: str,
    key: str,
    schema: T.StructType,
    partition_col: str = ARCHIVE_DATE,
) -> DataFrame:
    """Write ``batch`` so each of its keys is stored exactly once in ``target``.

    Old copies go wherever they are stored, also under another date than the
    batch gives the key. Writing the same batch twice gives the same table.
    Returns the staged batch.
    """
    new = staged(conform_to(batch, schema))
    replace_keys(new.select(key), new, target, key, schema, partition_col)
    return new


def replace_keys(keys: DataFrame, new: DataFrame, target: str, key: str, schema: T.StructType, partition_col: str) -> None:
    """Put the staged rows ``new`` in place of all stored rows whose ``key`` is in the staged ``keys``.

    A key without a new row is deleted. The partitions rebuilt are those of the new rows plus those that hold one
    of the keys today (found on the key and partition columns only); all
    others are not touched. A partition left without rows is replaced by an
    empty one. Only the stored rows that stay are staged again.
    """
    spark = new.sparkSession
    existing = read_partitioned(spark, target, schema)
    if existing is None:
        if not new.isEmpty():
            _write(new, target, "append", partition_col)
        return
    keys, _ = bounded_broadcast(keys.select(key))
    holding = existing.select(key, partition_col).join(keys, key, "left_semi").select(partition_col)
    dates = [r[0] for r in new.select(partition_col).union(holding).distinct().collect()]
    if not dates:
        return
    kept = staged(existing.where(_partition_filter(partition_col, dates)).join(keys, key, "left_anti"))
    rebuilt = kept.unionByName(new)
    present = {r[0] for r in rebuilt.select(partition_col).distinct().collect()}
    _write(rebuilt, target, "overwrite", partition_col, dynamic=True)
    empty_partitions(spark, target, partition_col, [d for d in dates if d not in present], schema)


def merge_latest(
    updates: DataFrame,
    target: str,
    key: str,
    order_col: str,
    schema: T.StructType,
    bucket_col: str,
    buckets: int,
) -> None:
    """Keyed upsert: after the merge each key holds its row with the highest ``order_col``.

    The target is partitioned by ``bucket_col = pmod(xxhash64(key), buckets)``;
    only buckets the updates touch are read and rewritten. A replayed or late
    update (a lower ``order_col``) loses to what is stored, so applying the
    same updates twice, or in any split, gives the same table. Rows are
    reduced per key before any shuffle by bucket, so a hot key never
    concentrates work, and a bucket's rows are spread over several tasks.
    """
    spark = updates.sparkSession
    cols = [f.name for f in schema.fields]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    # The batch is re-derivable from its source, so a cache (not a checkpoint) serves its two uses.
    tagged = latest_per_key(updates.select(*cols), key, order_col).withColumn(bucket_col, bucket).persist()
    try:
        touched = [r[0] for r in tagged.select(bucket_col).distinct().collect()]
        if not touched:
            return
        full_schema = T.StructType(schema.fields + [T.StructField(bucket_col, T.IntegerType(), True)])
        existing = read_partitioned(spark, target, full_schema)
        if existing is None:
            _write(_spread(tagged, key, bucket_col, buckets), target, "append", bucket_col, arranged=True)
            return
        current = existing.where(F.col(bucket_col).isin(touched))
        merged = staged(_spread(latest_per_key(current.unionByName(tagged), key, order_col), key, bucket_col, buckets))
        _write(merged, target, "overwrite", bucket_col, dynamic=True, arranged=True)
    finally:
        tagged.unpersist()


def _spread(df: DataFrame, key: str, bucket_col: str, buckets: int) -> DataFrame:
    """Deal a bucketed table out to as many tasks as the session shuffles to, several for each bucket.

    Streams run their batches without adaptive execution, so a second hash of
    the key splits the buckets here.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    return df.repartition(bucket_col, F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(parts)))


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the row with the highest ``order_col`` (ties: any one of them).

    ``max_by`` aggregates partially before the shuffle, so a key with very
    many rows is reduced map-side and never lands whole in one task.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col(order_col)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def upsert_by_key(
    batch: DataFrame,
    target: str,
    key: str,
    order_col: str,
    schema: T.StructType,
    partition_col: str = ARCHIVE_DATE,
) -> None:
    """Merge ``batch`` into a date-partitioned ``target``: per key the row with the highest ``order_col`` wins.

    ``order_col`` is carried only by the batch; stored rows rank below any
    batch row. A key's new row may land in another partition than its old copy.
    """
    cols = [f.name for f in schema.fields]
    new = staged(latest_per_key(batch.select(*cols, order_col), key, order_col).select(*cols))
    replace_keys(new.select(key), new, target, key, schema, partition_col)


def append_latest(
    updates: DataFrame,
    target: str,
    key: str,
    order_col: str,
    schema: T.StructType,
    bucket_col: str,
    buckets: int,
) -> None:
    """Merge-on-read ingestion: append the batch's latest row per key, bucketed by key.

    The cost is proportional to the batch, not to the table. Readers take
    the highest ``order_col`` per key (:func:`read_latest`); a replayed batch
    appends identical rows, which that reduction absorbs.
    :func:`compact_latest` folds the appended rows back to one per key.
    """
    cols = [f.name for f in schema.fields]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    rows = latest_per_key(updates.select(*cols), key, order_col).withColumn(bucket_col, bucket)
    _write(_spread(rows, key, bucket_col, buckets), target, "append", bucket_col, arranged=True)


def read_latest(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The current rows of a merge-on-read table: per key, the highest ``order_col``."""
    return latest_per_key(df, key, order_col)


def compact_latest(df: DataFrame, target: str, key: str, order_col: str, bucket_col: str) -> None:
    """Rewrite a merge-on-read table (read as ``df`` from ``target``) as one row per key.

    Old files are replaced only once all new ones are written. No bucket loses
    all its rows, so all are replaced.
    """
    _write(staged(latest_per_key(df, key, order_col)), target, "overwrite", bucket_col, dynamic=True)


# Characters Spark escapes (as %XX) in partition folder names, and the folder of NULL values.
_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x01, 0x20)} | {chr(0x7F)}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Empty-partition writes submitted at once.
_EMPTY_WRITERS = 16


def partition_folder(column: str, value) -> str:
    """The folder name Spark gives the partition ``column=value``."""
    if value is None:
        return f"{column}={NULL_PARTITION}"
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return f"{column}=" + "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in text)


def empty_partitions(spark, target: str, partition_col: str, values: list, schema: T.StructType) -> None:
    """Replace the given partitions of ``target`` by empty ones (a schema-only file each).

    A dynamic partition overwrite only replaces partitions that receive rows;
    this is how a rewrite expresses a partition that lost all of them.
    """
    if not values:
        return
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    empty = spark.createDataFrame([], data_schema).coalesce(1)

    def write_one(value) -> None:
        empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_folder(partition_col, value)}")

    # Each write is a tiny job dominated by scheduling; submit them together.
    with ThreadPoolExecutor(max_workers=min(_EMPTY_WRITERS, len(values))) as pool:
        list(pool.map(write_one, values))
