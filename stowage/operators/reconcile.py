"""Reconciliation of a source table with its archive.

* :func:`compare_counts` puts per-day counts of both sides on one day
  spine, so empty days show 0 and every day in the range is reported;
* :func:`compare_rows` reports every finding in one pass: keys missing on
  either side, keys stored more than once, and each field where a stored
  copy differs from the source (null-safe, case- and space-sensitive).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.text import value_text
from stowage.operators.counting import on_spine

MISMATCH = "mismatch"
MISSING_IN_ARCHIVE = "missing_in_archive"
MISSING_IN_SOURCE = "missing_in_source"
DUPLICATE_KEY = "duplicate_key"


def compare_counts(spine: DataFrame, source_counts: DataFrame, archive_counts: DataFrame, day_col: str = "day") -> DataFrame:
    """``day, source_count, archive_count, match`` for every day of the spine; counts 0, never NULL."""
    s = source_counts.withColumnRenamed(source_counts.columns[1], "source_count")
    a = archive_counts.withColumnRenamed(archive_counts.columns[1], "archive_count")
    both = on_spine(on_spine(spine, s, day_col, ["source_count"]), a, day_col, ["archive_count"])
    return both.select(day_col, "source_count", "archive_count",
                       (F.col("source_count") == F.col("archive_count")).alias("match"))


@dataclass(frozen=True)
class FieldPair:
    """One compared field: the archive column and the source value it must equal."""

    name: str
    source: Column
    archive: Column
    data_type: T.DataType


def compare_rows(source: DataFrame, archive: DataFrame, key: str, fields: list[FieldPair]) -> DataFrame:
    """All findings between ``source`` (unique by key) and ``archive`` (any copies).

    Returns ``key, finding, field, source_value, archive_value``; ``field`` is
    NULL except for mismatches, values are text (times with six fraction
    digits). When several stored copies of a key differ in the same field,
    the smallest differing archive text is reported.
    """
    s = source.select(F.col(key), F.lit(True).alias("_in_s"),
                      *[f.source.alias(f"_s_{i}") for i, f in enumerate(fields)])
    a = archive.select(F.col(key), F.lit(True).alias("_in_a"),
                       *[f.archive.alias(f"_a_{i}") for i, f in enumerate(fields)])

    duplicates = (
        archive.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        .select(key, F.lit(DUPLICATE_KEY).alias("finding"), *_null_texts())
    )

    # One pass over the join: each joined row carries its findings, exploded once and
    # reduced per (key, finding, field); repeated archive copies collapse there.
    j = a.join(s, key, "full_outer")

    def finding(kind: str, field=None, source_value=None, archive_value=None) -> Column:
        def text(v):
            return v if v is not None else F.lit(None).cast("string")
        return F.struct(F.lit(kind).alias("finding"), text(field).alias("field"),
                        text(source_value).alias("source_value"), text(archive_value).alias("archive_value"))

    diffs = F.array(*[
        F.when(~F.col(f"_s_{i}").eqNullSafe(F.col(f"_a_{i}")), finding(
            MISMATCH, F.lit(f.name),
            value_text(F.col(f"_s_{i}"), f.data_type), value_text(F.col(f"_a_{i}"), f.data_type),
        ))
        for i, f in enumerate(fields)
    ])
    per_row = (
        F.when(F.col("_in_s").isNull(), F.array(finding(MISSING_IN_SOURCE)))
        .when(F.col("_in_a").isNull(), F.array(finding(MISSING_IN_ARCHIVE)))
        .otherwise(F.filter(diffs, lambda d: d.isNotNull()))
    )
    findings = (
        j.select(key, F.explode(per_row).alias("d"))
        .groupBy(key, F.col("d.finding").alias("finding"), F.col("d.field").alias("field"))
        .agg(F.first("d.source_value").alias("source_value"), F.min("d.archive_value").alias("archive_value"))
    )
    return findings.unionByName(duplicates)


def _null_texts() -> list[Column]:
    return [F.lit(None).cast("string").alias(c) for c in ("field", "source_value", "archive_value")]
