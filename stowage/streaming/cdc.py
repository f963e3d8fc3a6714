"""Change-log streams and the retaining mirror.

The change log arrives as files (one or more per batch of changes) and is
read with a file stream source under its declared schema. The mirror
applies each micro-batch with ``foreachBatch``: the batch is reduced to the
latest insert/update-after image per key, shaped for the archive and merged
into a key-bucketed Parquet table, where the highest ``_seq`` per key wins.
Deletes are not applied, so a deleted key keeps its last image, and a later
re-insert replaces it. Because the merge keeps the highest ``_seq``,
replayed batches, late rows and any split of the log into batches give the
same table; the checkpoint records which files were consumed, so a stopped
mirror restarts where it left off.

Two write modes:

* ``append`` (merge-on-read, the default): each micro-batch appends only its
  latest image per key, at a cost proportional to the batch, whatever the
  size of the mirror. Readers reduce to the highest ``_seq`` per key.
  ``compact_every`` folds the table to one row per key after so many batches;
  :func:`compact_mirror` does it at any other time;
* ``merge`` (copy-on-write): each micro-batch rewrites the buckets it
  touches, so the stored table always holds one row per key and can be read
  as it is. For small mirrors, or changes that stay within few buckets.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stowage.functions.times import hour_start
from stowage.operators.changelog import INSERT, OP, SEQ, TS, UPDATE_AFTER, after_images, latest_per_key
from stowage.operators.conform import archive_shape
from stowage.operators.selection import bounded_broadcast
from stowage.sources.archive import append_latest, compact_latest, merge_latest, read_latest
from stowage.sources.tables import archive_schema_of, read_partitioned
from stowage.spec import CHANGE_SCHEMA, LOCAL_ZONE, TableSpec

BUCKET = "_bucket"


def change_stream(spark: SparkSession, folder: str, schema: T.StructType = CHANGE_SCHEMA,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the change-log files of ``folder`` (optionally matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_files(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                 processing_time: str = "3 seconds") -> StreamingQuery:
    """Write a stream to Parquet files with exactly-once file commits; waits when ``available_now``."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def mirror_schema(spec: TableSpec, round_doubles: bool = True) -> T.StructType:
    """The mirror's columns: archive shape, ``archive_date`` and the applied ``_seq``."""
    base = archive_schema_of(spec.schema, spec.renames, spec.rounded if round_doubles else ())
    return T.StructType(base.fields + [T.StructField(SEQ, T.LongType(), True)])


def mirror_rows(changes: DataFrame, spec: TableSpec, zone: str = LOCAL_ZONE, round_doubles: bool = True) -> DataFrame:
    """Latest insert/update-after image per key of a batch of changes, in mirror shape."""
    latest = latest_per_key(after_images(changes), spec.key, SEQ)
    return archive_shape(latest, spec, round_doubles=round_doubles, zone=zone, keep=(SEQ,))


def batch_applier(spec: TableSpec, target: str, buckets: int = 64, zone: str = LOCAL_ZONE,
                  round_doubles: bool = True, mode: str = "append",
                  compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that applies one micro-batch to the mirror at ``target``.

    In ``append`` mode, every ``compact_every``-th batch folds the table afterwards. That costs
    as much as the table is large, so it should be rare.
    """
    schema = mirror_schema(spec, round_doubles)
    write = {"merge": merge_latest, "append": append_latest}[mode]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # The writer reduces to the latest image per key itself, in one shuffle.
        images = archive_shape(after_images(batch), spec, round_doubles=round_doubles, zone=zone, keep=(SEQ,))
        write(images, target, spec.archive_name(spec.key), SEQ, schema, BUCKET, buckets)
        if mode == "append" and compact_every and (epoch_id + 1) % compact_every == 0:
            compact_mirror(batch.sparkSession, target, spec, round_doubles)

    return apply


def run_mirror(stream: DataFrame, spec: TableSpec, target: str, checkpoint: str, buckets: int = 64,
               zone: str = LOCAL_ZONE, available_now: bool = True, processing_time: str = "3 seconds",
               round_doubles: bool = True, mode: str = "append", compact_every: int | None = None) -> StreamingQuery:
    """Start the retaining mirror of ``stream`` into ``target``; waits for the end when ``available_now``."""
    writer = (
        stream.writeStream.foreachBatch(batch_applier(spec, target, buckets, zone, round_doubles, mode, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_mirror(spark: SparkSession, target: str, spec: TableSpec, round_doubles: bool = True,
                mode: str = "append") -> DataFrame:
    """The mirror's rows (without its bucket column); empty when nothing was applied yet.

    In ``append`` mode the stored rows are reduced to the highest ``_seq`` per key.
    """
    schema = mirror_schema(spec, round_doubles)
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
    df = read_partitioned(spark, target, full)
    if df is None:
        return spark.createDataFrame([], schema)
    rows = df.select(*[f.name for f in schema.fields])
    return read_latest(rows, spec.archive_name(spec.key), SEQ) if mode == "append" else rows


def compact_mirror(spark: SparkSession, target: str, spec: TableSpec, round_doubles: bool = True) -> None:
    """Fold an ``append``-mode mirror to one row per key (the highest ``_seq``)."""
    schema = mirror_schema(spec, round_doubles)
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
    df = read_partitioned(spark, target, full)
    if df is not None:
        compact_latest(df, target, spec.archive_name(spec.key), SEQ, BUCKET)


def run_keyed_sink(stream: DataFrame, key: str, target: str, checkpoint: str, schema: T.StructType,
                   buckets: int = 16, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows, of each batch one per ``key``; :func:`read_keyed` gives each key once."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        append_latest(batch, target, key, SEQ, schema, BUCKET, buckets)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_keyed(spark: SparkSession, target: str, schema: T.StructType, key: str) -> DataFrame:
    """What :func:`run_keyed_sink` wrote: per ``key`` the row with the highest ``_seq``, so replays collapse."""
    full = T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
    df = read_partitioned(spark, target, full)
    if df is None:
        return spark.createDataFrame([], schema)
    return read_latest(df.select(*[f.name for f in schema.fields]), key, SEQ)


def mirror_lag(changes: DataFrame, mirror: DataFrame, spec: TableSpec) -> DataFrame:
    """Per wall-clock hour of commit time (``_ts``): logged changes the mirror reflects and those still pending.

    Each change counts once, however often it was stored. An insert or
    update-after image is ``applied`` when the mirror holds its key with a
    ``_seq`` at least as high (that image or a later one), otherwise
    ``pending``; delete and update-before rows are never applied by a
    retaining mirror and count as ``skipped``.
    Output: ``hour_start, hour_end, applied, pending, skipped``.
    """
    key = spec.key
    # One row per _seq; partial aggregation absorbs replayed copies map-side.
    logged = changes.groupBy(SEQ).agg(F.first(key).alias(key), F.first(OP).alias(OP), F.first(TS).alias(TS))
    held, _ = bounded_broadcast(mirror.select(F.col(spec.archive_name(key)).alias(key), F.col(SEQ).alias("_held")))
    rows = logged.join(held, key, "left")
    applicable = F.col(OP).isin(INSERT, UPDATE_AFTER)
    reflected = applicable & F.coalesce(F.col("_held") >= F.col(SEQ), F.lit(False))

    def tally(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per_hour = rows.groupBy(hour_start(TS).alias("hour_start")).agg(
        tally(reflected).alias("applied"), tally(applicable & ~reflected).alias("pending"),
        tally(~applicable).alias("skipped"),
    )
    return per_hour.select("hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
                           "applied", "pending", "skipped")
