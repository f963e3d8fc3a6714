"""Row comparison that looks only where hashes differ.

Two copies of a large table mostly agree. Both sides are reduced to a digest
for each slice of each day (rows of a day, dealt out by a hash of their key);
every task adds up its own rows, so no row is shuffled for it. Only rows of
slices whose digests differ are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.reconcile import FieldPair, compare_rows
from stowage.operators.selection import bounded_broadcast
from stowage.session import staged

# Slices of a day. More of them leave fewer rows to compare, but make more digests.
SLICES = 256

_BRANCH = ["_day", "_slice"]


def _digest(values: list[Column]) -> Column:
    """64 bits that equal rows share; NULLs are told apart from missing values by their place."""
    nulls = F.concat(*(F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values))
    return F.xxhash64(nulls, *values)


def _slices(rows: DataFrame, day: str, key: str, slices: int) -> DataFrame:
    return rows.withColumns({"_day": F.col(day), "_slice": F.pmod(F.xxhash64(F.col(key)), F.lit(slices))})


def _digests(rows: DataFrame, day: str, key: str, values: list[Column], slices: int) -> DataFrame:
    """Number of rows and sum of row digests per slice. Repeated rows count each time."""
    sliced = _slices(rows.select(day, key, _digest([F.col(key), *values]).alias("_digest")), day, key, slices)
    return sliced.groupBy(*_BRANCH).agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col("_digest").cast("decimal(38,0)")).alias("_sum"))


def suspect_keys(source: DataFrame, archive: DataFrame, key: str, fields: list[FieldPair], day: str, slices: int = SLICES) -> DataFrame:
    """The keys of all rows, on either side, in slices that differ.

    Both sides have ``day`` (a date) and ``key``. A difference goes unseen only
    if the sums of 64-bit digests happen to agree.
    """
    ours = _digests(source, day, key, [f.source.cast(f.data_type) for f in fields], slices)
    theirs = _digests(archive, day, key, [f.archive.cast(f.data_type) for f in fields], slices)
    # A slice that both sides hold alike gives two equal rows, any other one row for each side that has it.
    unequal = ours.unionByName(theirs).groupBy(*_BRANCH, "_rows", "_sum").count().where("count = 1").select(*_BRANCH).distinct()
    unequal, _ = bounded_broadcast(staged(unequal))
    sides = [_slices(rows.select(day, key), day, key, slices) for rows in (source, archive)]
    same_day = [F.col(f"rows.{c}").eqNullSafe(F.col(f"unequal.{c}")) for c in _BRANCH]
    found = [side.alias("rows").join(unequal.alias("unequal"), same_day, "left_semi").select(key) for side in sides]
    return found[0].unionByName(found[1]).distinct()


def compare_by_hash_tree(source: DataFrame, archive: DataFrame, key: str, fields: list[FieldPair], day: str, slices: int = SLICES) -> DataFrame:
    """The findings of :func:`stowage.operators.reconcile.compare_rows`, without comparing what agrees.

    All rows of a suspect key are compared, also copies under another day.
    """
    suspects, _ = bounded_broadcast(staged(suspect_keys(source, archive, key, fields, day, slices)))
    return compare_rows(source.join(suspects, key, "left_semi"), archive.join(suspects, key, "left_semi"), key, fields)
