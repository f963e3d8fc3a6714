"""Shared helpers of the runbook jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stowage.session import ensure_checkpoint_dir, work_dir
from stowage.sources.tables import read_table

D = dt.date
T = dt.datetime


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables under its declared schema."""
    return read_table(spark, tables_dir, name)


def scratch(spark: SparkSession, label: str) -> str:
    """A fresh working folder for one run (under ``spark.checkpoint.dir``)."""
    ensure_checkpoint_dir(spark)
    return work_dir(spark, label)
