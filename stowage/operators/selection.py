"""Row selection: time windows, key sets and parent/child joins.

All windows are half-open ``[start, end)`` on wall-clock ``timestamp_ntz``
values unless a function says otherwise, and all bounds are literals, so the
predicates reach the Parquet scan as pushed filters.

Joins between children and parents are single-key equi-joins on the
foreign key. A parent key may own a large share of all children; the joins
keep the child side on the stream side so adaptive execution can split a
hot key's partition, and counts are pre-aggregated per key before they meet
the parents (see :mod:`stowage.operators.counting`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.times import local_to_instant, wall_time
from stowage.spec import LOCAL_ZONE, Relation

# Largest key set (rows) shipped whole to every task. A parent window or a
# purge's key set below this is broadcast, so the child side is filtered in
# place with no shuffle and a hot parent key costs nothing extra; above it
# the join shuffles both sides and adaptive execution splits a hot key's
# partition. Keys are short strings: 2 million rows stay well under 200 MB.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` holds at most ``max_rows`` rows, else ``(df, False)``.

    The default limit is :data:`MAX_BROADCAST_ROWS`.

    The size is checked exactly with a count (cheap for a filtered key
    column or a staged table, and aggregated per task before any shuffle),
    not guessed from file sizes.
    """
    if df.count() <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows):
        return F.broadcast(df), True
    return df, False


def in_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col < end``; NULL times never qualify."""
    return df.where((F.col(col) >= wall_time(start)) & (F.col(col) < wall_time(end)))


def in_closed_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with ``low <= col <= high`` (both bounds included)."""
    return df.where((F.col(col) >= wall_time(low)) & (F.col(col) <= wall_time(high)))


def zoned_bounds(start, end, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """Instants of two wall-clock bounds read in ``zone``."""
    return local_to_instant(wall_time(start), zone), local_to_instant(wall_time(end), zone)


def in_zoned_range(df: DataFrame, col: str, start, end, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows whose instant ``col`` lies in a range given as wall-clock bounds in ``zone``."""
    lo, hi = zoned_bounds(start, end, zone)
    return df.where((F.col(col) >= lo) & (F.col(col) < hi))


def window_keys(parents: DataFrame, rel: Relation, start, end, with_time: bool = True) -> DataFrame:
    """Keys of the parents created in ``[start, end)``, with their creation time."""
    cols = [rel.parent.key] + ([rel.parent.time_col] if with_time else [])
    return in_range(parents, rel.parent.time_col, start, end).select(*cols)


def with_key_list(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Rows whose ``col`` is in a literal list of keys (exact match)."""
    return df.where(F.col(col).isin(list(keys)))


def lookup(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def _parent_side(parents: DataFrame, rel: Relation, extra: dict[str, str] | None) -> DataFrame:
    cols = [F.col(rel.parent.key).alias(rel.foreign_key)]
    cols += [F.col(src).alias(dst) for src, dst in (extra or {}).items()]
    return parents.select(*cols)


def children_of(children: DataFrame, parents: DataFrame, rel: Relation, parent_cols: dict[str, str] | None = None) -> DataFrame:
    """Inner join: children whose parent is in ``parents``; orphans drop out.

    ``parent_cols`` maps parent columns to output names to carry along
    (e.g. ``{"create_time": "parent_create_time"}``). Parents are unique by key,
    so each child appears at most once.
    """
    if not parent_cols:
        return keep_children_of(children, parents, rel)
    side, _ = bounded_broadcast(_parent_side(parents, rel, parent_cols))
    joined = children.join(side, rel.foreign_key, "inner")
    return joined.select(*children.columns, *parent_cols.values())


def keep_children_of(children: DataFrame, parent_keys: DataFrame, rel: Relation, key_col: str | None = None) -> DataFrame:
    """Semi-join: children whose foreign key is in a key table; each child once."""
    keys, _ = bounded_broadcast(parent_keys.select(F.col(key_col or rel.parent.key).alias(rel.foreign_key)))
    return children.join(keys, rel.foreign_key, "left_semi").select(*children.columns)


def drop_children_of(children: DataFrame, parent_keys: DataFrame, rel: Relation, key_col: str | None = None) -> DataFrame:
    """Anti-join: children whose foreign key is not in a key table.

    A NULL foreign key matches nothing, so such children survive, as orphans do.
    """
    keys, _ = bounded_broadcast(parent_keys.select(F.col(key_col or rel.parent.key).alias(rel.foreign_key)))
    return children.join(keys, rel.foreign_key, "left_anti").select(*children.columns)


def orphans(children: DataFrame, parents: DataFrame, rel: Relation) -> DataFrame:
    """Children whose foreign key is NULL or names no parent."""
    return drop_children_of(children, parents.select(rel.parent.key), rel)


def childless(parents: DataFrame, children: DataFrame, rel: Relation) -> DataFrame:
    """Parents no child points to."""
    # distinct() reduces each task's references map-side, so a hot parent is one row per task before the shuffle.
    refs = children.select(F.col(rel.foreign_key).alias(rel.parent.key)).where(F.col(rel.parent.key).isNotNull()).distinct()
    return parents.join(refs, rel.parent.key, "left_anti").select(*parents.columns)


def attach_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on one key: every left row once per matching right row, or with NULLs."""
    return left.join(right, key, "left").select(*left.columns, *[c for c in right.columns if c != key])
