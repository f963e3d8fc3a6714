"""Shaping rows for a write: archive shapes, required columns, snapshots, quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.numbers import round_half_away_to_int
from stowage.functions.text import micro_text
from stowage.functions.times import local_to_instant
from stowage.spec import ARCHIVE_DATE, LOCAL_ZONE, TableSpec


def project_renamed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in source order, renamed to archive names; values and types unchanged."""
    return df.select(*[F.col(c).alias(spec.archive_name(c)) for c in spec.columns])


def archive_shape(df: DataFrame, spec: TableSpec, round_doubles: bool = True, zone: str = LOCAL_ZONE,
                  date_from: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows in archive shape.

    Columns renamed by the spec, ``spec.rounded`` doubles rounded half away
    from zero to int (when ``round_doubles``), wall-clock times stored as
    instants of ``zone``, plus ``archive_date`` = the local date of
    ``date_from`` (default: the spec's time column; for children pass the
    parent's creation time). ``keep`` columns are carried after ``archive_date``.
    """
    cols: list[Column] = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if round_doubles and f.name in spec.rounded:
            c = round_half_away_to_int(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = local_to_instant(c, zone)
        cols.append(c.alias(spec.archive_name(f.name)))
    cols.append(F.to_date(F.col(date_from or spec.time_col)).alias(ARCHIVE_DATE))
    cols += [F.col(c) for c in keep]
    return df.select(*cols)


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], context: str = "write") -> DataFrame:
    """Declare ``columns`` non-nullable; a NULL in any of them fails the job.

    ``coalesce(c, raise_error(...), <literal>)`` raises when a NULL reaches
    it, and the trailing literal (never reached) makes the column
    non-nullable in the schema. Apply it directly before the write: an
    unused guarded column could otherwise be pruned away by the optimizer.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in columns:
            msg = f"{context}: required column {f.name} is NULL"
            c = F.coalesce(c, F.raise_error(F.lit(msg)).cast(f.dataType), _placeholder(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def _placeholder(data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return F.lit(dt.datetime(1970, 1, 1)).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.lit("")
    return F.lit(0).cast(data_type)


def times_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Render the given wall-clock columns as 'yyyy-MM-dd HH:mm:ss.SSSSSS' text, in place."""
    return df.select(*[micro_text(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def quarantine_reasons(df: DataFrame, key: str, rules: dict[str, str]) -> DataFrame:
    """One row per (key, reason) for each rule ``{reason: column}`` whose column is NULL."""
    checks = F.array(*[F.when(F.col(col).isNull(), F.lit(reason)) for reason, col in rules.items()])
    return (
        df.select(key, F.explode(F.filter(checks, lambda r: r.isNotNull())).alias("reason"))
    )


def split_valid(df: DataFrame, rules: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, rows breaking at least one)."""
    bad = None
    for col in rules.values():
        cond = F.col(col).isNull()
        bad = cond if bad is None else (bad | cond)
    return df.where(~bad), df.where(bad)
