"""A manifest of a dataset from which anyone can prove that a row belongs to it.

Rows become leaves of hash trees, a tree per partition of the table; the roots
of these trees are the leaves of one more tree, whose root stands for the whole
dataset. Every :data:`FANOUT` neighbours share a parent, so a proof of a row is
the digests of its siblings on each level.

Trees are stored as append logs in postorder: a node is written as soon as its
last child is. Where a node lies follows from the sizes of the subtrees before
it, so siblings are found by address, without pointers. Builders are aligned
to :data:`BLOCK` leaves: each writes whole subtrees alone, and the next layer
of builders goes on from their topmost nodes. A tree of any size is thus spread
over many small tasks, however few trees there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import ascii_lower, saved
from stowage.operators.ranking import rank_within
from stowage.operators.selection import bounded_broadcast
from stowage.sources.tables import read_table

FANOUT = 8
# A builder takes so many levels, and so many leaves or nodes of the layer below.
LEVELS = 4
BLOCK = FANOUT**LEVELS

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its number of bytes, a colon and its text; NULL as a dash."""
    parts = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*(F.coalesce(p, F.lit("-")) for p in parts)).cast("binary"), 256)


def log_position(leaves: int, level: int, index):
    """Where the node ``index`` (a number or an array of them) of ``level`` lies in the log of a tree of ``leaves``.

    Before it lie all leaves before its last one, all parents that those
    complete, and the levels below it that end with the same leaf.
    """
    last = np.minimum((np.asarray(index, dtype=np.int64) + 1) * FANOUT**level, leaves) - 1
    position, complete = last + level, last // FANOUT
    while np.any(complete):
        position, complete = position + complete, complete // FANOUT
    return position


def _build(base: int):
    """Log of the subtree over the nodes of one block, which lie ``base`` levels above the leaves."""

    def build(key: tuple, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        leaves = nodes["leaves"][0].as_py()
        single = leaves <= FANOUT**base * BLOCK
        digests, first = nodes["digest"].to_pylist(), nodes["index"][0].as_py()
        written = []
        for level in range(base, base + LEVELS + 1):
            written.append((level, np.arange(first, first + len(digests)), digests))
            if single and len(digests) == 1:
                break
            first //= FANOUT
            digests = [hashlib.sha256("".join(digests[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]
        positions = np.concatenate([log_position(leaves, level, index) for level, index, _ in written])
        order = np.argsort(positions)  # the order in which the nodes are complete
        n = len(order)
        return pa.table(
            {
                "tree": pa.array([key[0].as_py()] * n, pa.string()),
                "leaves": pa.array(np.full(n, leaves)),
                "block": pa.array(np.full(n, key[1].as_py())),
                "position": pa.array(positions[order]),
                "level": pa.array(np.concatenate([np.full(len(index), level) for level, index, _ in written])[order]),
                "index": pa.array(np.concatenate([index for _, index, _ in written])[order]),
                "digest": pa.array(np.concatenate([np.array(digests) for *_, digests in written])[order].tolist(), pa.string()),
            }
        )

    return build


_LOG = "tree string, leaves long, block long, position long, level long, index long, digest string"


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("index") / BLOCK))


@dataclass
class TreeLog:
    """The logs of some trees, a table for each layer of builders.

    A layer's topmost nodes are what the next layer starts from; they stand in both tables.
    """

    layers: list[DataFrame]

    def inputs(self, layer: int) -> DataFrame:
        """``tree``, ``leaves``, ``index`` and ``digest`` of the nodes that ``layer`` (1 or more) starts from."""
        top = layer * LEVELS
        nodes = self.layers[layer - 1].where((F.col("level") == top) & (F.col("leaves") > FANOUT**top))
        return nodes.select("tree", "leaves", "index", "digest")

    def roots(self) -> DataFrame:
        """``tree`` and the ``digest`` of its root."""
        firsts = [layer.where("index = 0").select("tree", "level", "digest") for layer in self.layers]
        nodes = firsts[0]
        for more in firsts[1:]:
            nodes = nodes.unionByName(more)
        return nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))


def write_log(leaves: DataFrame) -> TreeLog:
    """Build the trees over ``leaves``: ``tree``, ``leaves`` (their number in the tree), ``index`` (from 0), ``digest``.

    No column may hold NULLs. No leaves give empty logs.
    """
    log = TreeLog([])
    nodes = leaves.select("tree", "leaves", "index", "digest")
    while not log.layers or not nodes.isEmpty():
        built = _in_blocks(nodes).groupBy("tree", "block").applyInArrow(_build(len(log.layers) * LEVELS), _LOG)
        log.layers.append(saved(built, "manifest-log"))
        nodes = log.inputs(len(log.layers))
    return log


def _find_siblings(base: int):
    """Proofs of a block's members, from its part of the log and the proof of its topmost node."""

    def find(key: tuple, members: pa.Table, nodes: pa.Table) -> pa.Table:
        above = next((x for x in nodes["above"].to_pylist() if x is not None), [])
        nodes = nodes.filter(pa.compute.is_valid(nodes["position"])).sort_by("position")
        positions, digests = nodes["position"].to_numpy(), nodes["digest"].to_pylist()
        leaves, top = nodes["leaves"][0].as_py(), nodes["level"][-1].as_py()
        proofs: dict[int, list[str]] = {}
        index = members["index"].to_numpy()
        for i in np.unique(index):
            proof, own = [], int(i)
            for level in range(base, top):
                first = own // FANOUT * FANOUT
                width = -(-leaves // FANOUT**level)  # nodes on this level
                run = np.arange(first, min(first + FANOUT, width))
                siblings = [digests[at] for at in np.searchsorted(positions, log_position(leaves, level, run))]
                proof += ["".join(siblings[: own - first]), "".join(siblings[own - first + 1 :])]
                own //= FANOUT
            proofs[i] = proof + above
        found = pa.array([proofs[i] for i in index], pa.list_(pa.string()))
        return members.drop_columns(["block"]).append_column("proof", found)

    return find


def prove(members: DataFrame, log: TreeLog, above: DataFrame | None = None) -> DataFrame:
    """Add ``proof`` to ``members``, whose ``tree`` and ``index`` name leaves of ``log``.

    A proof holds two texts per level, from the leaf up: the joined digests of
    the siblings before the node and of those after it. ``above`` (``tree``,
    ``proof``) is what to add at the end for each tree.
    """
    upper = None  # proofs of the topmost nodes of the layer's blocks
    for layer in reversed(range(len(log.layers))):
        nodes = log.layers[layer]
        part = nodes.select("tree", "block", "leaves", "position", "level", "digest", F.lit(None).cast("array<string>").alias("above"))
        if upper is not None:
            part = part.unionByName(upper.select("tree", F.col("index").alias("block"), F.col("proof").alias("above")), allowMissingColumns=True)
        if above is not None:
            ends = nodes.where((F.col("index") == 0) & (F.col("leaves") <= FANOUT ** (layer * LEVELS) * BLOCK)).select("tree").distinct()
            ends = ends.join(above, "tree").select("tree", F.lit(0).cast("long").alias("block"), F.col("proof").alias("above"))
            part = part.unionByName(ends, allowMissingColumns=True)
        wanted = _in_blocks(log.inputs(layer).select("tree", "index") if layer else members)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema if f.name != "block")
        upper = wanted.groupBy("tree", "block").cogroup(part.groupBy("tree", "block"))
        upper = upper.applyInArrow(_find_siblings(layer * LEVELS), f"{fields}, proof array<string>")
        if layer:
            upper = saved(upper, "manifest-proofs")
    return upper


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    befores = F.sequence(F.lit(0), F.size(proof) - 1, F.lit(2))
    climb = F.aggregate(befores, leaf, lambda own, i: F.sha2(F.concat(F.get(proof, i), own, F.get(proof, i + 1)).cast("binary"), 256))
    return F.when(F.size(proof) == 0, leaf).otherwise(climb)


@dataclass
class Manifest:
    """``rows`` (their columns, ``tree`` and ``index``), the log of their trees, that of the roots' tree, and its root."""

    rows: DataFrame
    log: TreeLog
    root_log: TreeLog
    subtrees: DataFrame
    root: str | None

    def proofs(self) -> DataFrame:
        """``rows`` with ``subroot`` and the ``proof`` that leads from the leaf to the root of the dataset."""
        above = saved(prove(self.subtrees.select(F.col("tree").alias("name"), F.lit("").alias("tree"), "index"), self.root_log), "subroot-proofs")
        proven = prove(self.rows, self.log, above.select(F.col("name").alias("tree"), "proof"))
        subroots, _ = bounded_broadcast(self.subtrees.select("tree", F.col("digest").alias("subroot")))
        return proven.join(subroots, "tree")


def write_manifest(rows: DataFrame, partition: str, order: str, leaf: str) -> Manifest:
    """Build the manifest of ``rows``: a tree per value of ``partition`` over ``leaf`` in the order of ``order``.

    NULLs come first in either order, and make a tree of their own in
    ``partition``; rows equal in ``order`` follow their digests. Repeated rows are leaves of their
    own. No rows give no root. ``rows`` may have further columns but not
    ``tree``, ``index``, ``leaves``, ``block`` and ``proof``.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    placed = rank_within(saved(rows.withColumn("tree", key), "manifest-rows"), [order, leaf], ["tree"], "index")
    placed = placed.withColumn("index", F.col("index") - 1)
    sizes, _ = bounded_broadcast(saved(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")), "tree-sizes"))
    log = write_log(placed.select("tree", "index", F.col(leaf).alias("digest")).join(sizes, "tree"))
    subtrees = rank_within(log.roots(), "tree", rank_col="index").withColumn("index", F.col("index") - 1)
    n = subtrees.count()
    root_log = write_log(subtrees.select(F.lit("").alias("tree"), F.lit(n).cast("long").alias("leaves"), "index", "digest"))
    root = root_log.roots().first()
    return Manifest(placed, log, root_log, subtrees, root and root["digest"])


def verify_documents(docs: DataFrame, tampered_text: Column, tampered: Column) -> DataFrame:
    """Prove every row of ``docs`` against a manifest of the originals, some of them with another text.

    ``docs`` has :data:`LEAF_COLUMNS`; others are ignored. Rows for which
    ``tampered`` is true are presented with ``tampered_text``. Per row:
    ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (a digest of the proof) of
    the original, ``folded_root`` from the row as presented, and ``verified``: whether both roots agree.
    """
    values = [F.col(c) for c in LEAF_COLUMNS]
    presented = row_digest(*values[:-1], tampered_text)
    rows = docs.select("doc_id", "lang", row_digest(*values).alias("leaf"), F.when(tampered, presented).alias("presented"))
    manifest = write_manifest(rows, "lang", "doc_id", "leaf")
    folded = manifest.proofs().select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256"),
        fold(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove all rows of ``documents``; a third of them, chosen by id, comes with its capitals lowered."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return verify_documents(read_table(spark, tables_dir, "documents"), ascii_lower(F.col("text")), tampered)
