"""Dedupe: rewrite an archive so each key is stored once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.times import instant_to_local
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged
from stowage.sources.archive import replace_rows
from stowage.spec import LOCAL_ZONE, TableSpec


def equals_source(archive: DataFrame, source: DataFrame, spec: TableSpec, zone: str = LOCAL_ZONE) -> DataFrame:
    """Archive rows with ``_same``: true when the copy equals its source row in every field.

    Only source rows whose key the archive rows name are read into the join
    (a size-checked broadcast filter), not the whole source table.
    """
    archive_keys, _ = bounded_broadcast(archive.select(F.col(spec.archive_name(spec.key)).alias(spec.key)).distinct())
    named = source.join(archive_keys, spec.key, "left_semi")
    s = named.select(*[F.col(c).alias(f"_src_{c}") for c in spec.columns])
    j = archive.join(s, F.col(spec.archive_name(spec.key)) == F.col(f"_src_{spec.key}"), "left")
    checks = []
    for f in spec.schema.fields:
        if f.name == spec.key:
            continue
        a = F.col(spec.archive_name(f.name))
        if isinstance(f.dataType, T.TimestampNTZType):
            a = instant_to_local(a, zone)
        checks.append(a.eqNullSafe(F.col(f"_src_{f.name}")))
    same = F.col(f"_src_{spec.key}").isNotNull() & reduce(lambda x, y: x & y, checks)
    return j.select(*archive.columns, same.alias("_same"))


def dedupe(archive: DataFrame, source: DataFrame, spec: TableSpec, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per key, preferring a copy equal to the source; keys absent from the source are kept."""
    marked = equals_source(archive, source, spec, zone)
    cols = archive.columns
    best = marked.groupBy(spec.archive_name(spec.key)).agg(
        F.max_by(F.struct(*cols), F.col("_same").cast("int")).alias("_row")
    )
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def dedupe_archive(archive: DataFrame, source: DataFrame, spec: TableSpec, target: str,
                   zone: str = LOCAL_ZONE) -> None:
    """Rewrite ``target`` (the archive ``archive`` was read from) with one row per key.

    Only the copies of repeated keys are compared with the source; the chosen
    ones then replace them. Partitions without such a key are not touched.
    """
    key = spec.archive_name(spec.key)
    repeated = staged(archive.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select(key))
    repeated_keys, _ = bounded_broadcast(repeated)
    copies = archive.join(repeated_keys, key, "left_semi").select(*archive.columns)
    replace_rows(dedupe(copies, source, spec, zone), target, key, archive.schema)
