"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked when their 64-bit fingerprints differ in few bits.
Candidates come from a ring: cut the bits into m segments placed in a circle.
If two fingerprints differ in at most t bits in all, there is a segment to
start from such that the first l segments differ in at most l * t / m bits,
for every l. Starts whose first budgets are 0 bits give keys to join on; the
further budgets prune the candidates before all bits are compared.

One ring alone gives keys too short for a large corpus, and groups of near
copies would share them. So the bits outside the first ring's key form a
second ring, whose own start lengthens the key: 15 keys of about 38 bits for
a distance of 2. Both steps are exact; no link is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.common import free_name, saved
from stowage.llm.components import components
from stowage.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A to Z are lower-cased; words are separated by ASCII white space. Every
    occurrence of a shingle counts. A text shorter than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[words_per_shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, last, strict=False)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    """``bits`` in ``parts`` segments of nearly equal length."""
    edges = [round(i * len(bits) / parts) for i in range(parts + 1)]
    return [bits[a:b] for a, b in zip(edges, edges[1:], strict=False)]


def _mask(bits: list[int]) -> int:
    """The signed 64-bit integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _chains(bits: list[int], parts: int, distance: int) -> list[tuple[list[int], list[list[int]], list[tuple[int, int]]]]:
    """For each start in the ring of ``parts`` segments: its key bits, the other segments, and ``(mask, budget)`` of its longer chains."""
    ring = _cut(bits, parts)
    out = []
    for start in range(parts):
        turned = ring[start:] + ring[:start]
        free = next(n for n in range(1, parts + 1) if (n + 1) * distance // parts > 0)
        budgets = [(_mask(sum(turned[:n], [])), n * distance // parts) for n in range(free + 1, parts)]
        out.append((sum(turned[:free], []), turned[free:], budgets))
    return out


def ring_keys(distance: int = MAX_DISTANCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Key masks of the two rings, each with the ``(mask, budget)`` pairs its candidates must keep."""
    keys = []
    for outer, rest, outer_budgets in _chains(list(range(BITS)), distance + 1, distance):
        for inner, _, inner_budgets in _chains(sum(rest, []), 2 * distance + 1, distance):
            keys.append((_mask(outer + inner), outer_budgets + inner_budgets))
    return keys


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of column ``print`` that differ in at most ``distance`` bits."""
    if distance == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    rings = ring_keys(distance)
    keyed = prints.select(
        "print",
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("ring"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, (m, _) in enumerate(rings)))
        ).alias("k"),
    ).select("print", "k.ring", "k.key")
    a, b = keyed.withColumnRenamed("print", "a"), keyed.withColumnRenamed("print", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(n: int) -> Column:
        """The n-th chain of the pair's ring keeps its budget."""
        masks = F.array(*(F.lit(budgets[n][0]) for _, budgets in rings))
        most = F.array(*(F.lit(budgets[n][1]) for _, budgets in rings))
        return F.bit_count(differ.bitwiseAND(F.get(masks, F.col("ring")))) <= F.get(most, F.col("ring"))

    near = reduce(Column.__and__, [within(n) for n in range(len(rings[0][1]))], F.bit_count(differ) <= distance)
    pairs = a.join(b, ["ring", "key"]).where((F.col("a") < F.col("b")) & near)
    return pairs.select("a", "b").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``row_hash`` and ``print`` of every row; and ``print`` with its group's ``root``, for distinct prints."""
    rows = saved(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64(F.col(doc_id), F.col(text)).alias("row_hash"),
            fingerprints(F.col(text)).alias("print"),
        ),
        "fingerprints",
    )
    prints = saved(rows.select("print").distinct(), "distinct-fingerprints")
    roots = components(linked_fingerprints(prints, distance)).select(F.col("a").alias("print"), F.col("b").alias("root"))
    return rows, prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = MAX_DISTANCE
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``print`` (fingerprint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` bits. NULL ids count as larger than any other: only a group
    without ids has a NULL ``component_id``. NULL and empty texts have
    fingerprint 0 and form groups like any other. Equal fingerprints are one
    node of the graph, so copies add no links, however many there are.
    """
    rows, groups = _grouped(docs, doc_id, text, distance)
    first = rows.groupBy("print").agg(F.min("doc_id").alias("first")).join(groups, "print")
    least = first.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first: Spark splits the rows of a very common fingerprint only in a join of plain tables.
    named = saved(groups.join(least, "root").select("print", "component_id"), "fingerprint-groups")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group, with all their columns.

    First is the smallest id (NULL last); of repeated rows one is kept.
    """
    rows, groups = _grouped(docs, doc_id, text, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    firsts = rows.groupBy("print").agg(F.min(order).alias("first")).join(groups, "print")
    kept = firsts.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.row_hash").alias("kept_hash"), F.col("first.doc_id").alias("kept_id")
    )
    row_hash = free_name(docs, "row_hash")
    kept = kept.toDF(free_name(docs, "kept_hash"), free_name(docs, "kept_id"))
    keyed = docs.withColumn(row_hash, F.xxhash64(F.col(doc_id), F.col(text)))
    joined = keyed.join(kept, (F.col(row_hash) == kept[0]) & F.col(doc_id).eqNullSafe(kept[1]), "left_semi")
    return joined.dropDuplicates([row_hash, doc_id]).select(*docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
