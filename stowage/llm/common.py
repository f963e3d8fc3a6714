"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.session import work_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage: whatever reads the result repeats only the read when an
    executor is lost, and expensive columns are computed once.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it.

    A lambda that refers to an outer expression would compute it again for
    every element; a bound variable does not.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is much faster than translate() and does the same to pure ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, capitals, capitals.lower())
    )
