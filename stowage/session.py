"""Session settings and the shared working folder.

Jobs that stage or rewrite data put their intermediate tables under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system on
a real cluster), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins at run
# time (broadcast once a side is measured small, split skewed partitions of a
# hot parent key), and archive instants are written as plain microseconds.
# Broadcasts chosen from file-size estimates are off: a compressed file's size
# does not bound its rows in memory. Joins broadcast either a side whose rows
# were counted (stowage.operators.selection.bounded_broadcast) or a side
# whose shuffle output adaptive execution has measured.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Staged (checkpointed) tables are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "stowage", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
        root = current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs stage data under it, so it must name "
            "a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Apply ``spark.checkpoint.dir`` to the context so ``DataFrame.checkpoint`` uses it."""
    try:
        if spark.sparkContext.getCheckpointDir():
            return
    except Exception:
        return
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stowage/{label}-{uuid.uuid4().hex}"


def staged(df):
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used before a write that replaces data the plan reads, and wherever a
    result must not be recomputed differently after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
