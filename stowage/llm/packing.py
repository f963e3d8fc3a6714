"""Packing tokenized documents into training sequences of balanced cost.

A step of training costs a linear part for its tokens and a quadratic part
for the attention within each document. Documents are placed in descending
order, each into the sequence that costs least so far and has room, so that
sequences come out full and about equally expensive.

Each task packs the documents it reads; nothing is shuffled. Its open
sequences hold a bounded number of tokens, whatever its input.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.tokens import default_vocabulary, encoder
from stowage.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# Tokens packed together: more balance better, fewer take less memory.
GROUP_TOKENS = 1 << 20
# Cost of n tokens of one document in one sequence: LINEAR * n + QUADRATIC * n * n.
LINEAR = 1.0
QUADRATIC = 1.0 / 1024

# A stretch of one document: (document, first token, number of tokens).
Piece = tuple[int, int, int]
_NONE = (math.inf, -1, -1)


def _cost(n: int) -> float:
    return LINEAR * n + QUADRATIC * n * n


class _Open:
    """Open sequences by their room: finds the cheapest of all that have room for so many tokens."""

    def __init__(self, most: int):
        """``most``: the largest room there is."""
        self.leaves = 1 << most.bit_length()
        self.by_room: dict[int, list[tuple[float, int]]] = {}
        # A tree over the rooms: each node has the cheapest (cost, sequence, room) below it.
        self.tree = [_NONE] * (2 * self.leaves)

    def _renew(self, room: int) -> None:
        heap, at = self.by_room[room], self.leaves + room
        self.tree[at] = (*heap[0], room) if heap else _NONE
        while at > 1:
            at //= 2
            self.tree[at] = min(self.tree[2 * at], self.tree[2 * at + 1])

    def add(self, cost: float, sequence: int, room: int) -> None:
        heapq.heappush(self.by_room.setdefault(room, []), (cost, sequence))
        self._renew(room)

    def take(self, tokens: int) -> tuple[float, int, int]:
        """Take out the cheapest sequence with room for ``tokens``, or the cheapest of all if none has."""
        best = _NONE
        if tokens < self.leaves:
            at = self.leaves + tokens
            best = self.tree[at]
            while at > 1:
                if at % 2 == 0:
                    best = min(best, self.tree[at + 1])
                at //= 2
        if best is _NONE:
            best = self.tree[1]
        heapq.heappop(self.by_room[best[2]])
        self._renew(best[2])
        return best


def balanced(pieces: list[Piece], capacities: list[int]) -> list[list[Piece]]:
    """Fill sequences of the given capacities, which add up to the pieces' tokens, exactly.

    The longest piece left goes to the cheapest sequence that takes it whole.
    If there is none, it fills the cheapest, and what is left of it returns to the queue.
    """
    placed: list[list[Piece]] = [[] for _ in capacities]
    sequences = _Open(max(capacities, default=0))
    for i, capacity in enumerate(capacities):
        sequences.add(0.0, i, capacity)
    longest = [(-n, doc, start) for doc, start, n in pieces]
    heapq.heapify(longest)
    while longest:
        n, doc, start = heapq.heappop(longest)
        n = -n
        cost, at, room = sequences.take(n)
        now = min(n, room)
        placed[at].append((doc, start, now))
        if now < room:
            sequences.add(cost + _cost(now), at, room - now)
        if now < n:
            heapq.heappush(longest, (now - n, doc, start + now))
    return placed


def _sequences(pieces: list[Piece], length: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of the pieces, and the pieces kept for the next group.

    The last group keeps nothing: its remainder makes sequences whose lengths
    are powers of two, which need no padding.
    """
    full, rest, later = [], [], []
    for doc, start, n in pieces:
        while n >= length:
            full.append([(doc, start, length)])
            start, n = start + length, n - length
        if n:
            rest.append((doc, start, n))
    over = sum(n for _, _, n in rest) % length
    tail = []
    if last:
        tail = [1 << k for k in reversed(range(over.bit_length())) if over >> k & 1]
    else:
        while over:
            doc, start, n = rest.pop()
            kept = min(n, over)
            later.append((doc, start + n - kept, kept))
            if kept < n:
                rest.append((doc, start, n - kept))
            over -= kept
    tokens = sum(n for _, _, n in rest)
    return full + balanced(rest, [length] * (tokens // length) + tail), later


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    end_id: int = 0,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``vocabulary`` is a ``tokenizers`` JSON file of a byte-level BPE (default:
    the one in TOKENIZER_DIR), read here and sent to the tasks. Each text (NULL: empty) is followed
    by ``end_id``. Documents may be cut anywhere; each token lies in exactly
    one piece. One row per piece:

    - ``doc_id``, ``doc_tokens`` (the document's tokens), ``start``, ``length``
      (the piece within it);
    - ``sequence_id``, ``offset`` (where it lies there, without gaps);
    - ``ids``: its token ids, little-endian unsigned 32-bit.

    Sequences are full, but for the last ones of a task, whose lengths are powers of
    two. Repeated rows and NULL ids are packed like any other; further columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        names: dict[int, object] = {}
        tokens: dict[int, bytes] = {}
        open_pieces: list[Piece] = []
        n_docs = held = 0
        next_sequence = TaskContext.get().partitionId() << 40

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal open_pieces, held, next_sequence
            sequences, open_pieces = _sequences(open_pieces, length, last)
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, n in sequence:
                    ids = tokens[doc]
                    out.append((names[doc], start, n, len(ids) // 4, next_sequence, offset, ids[4 * start : 4 * (start + n)]))
                    offset += n
                next_sequence += 1
            left = {doc for doc, _, _ in open_pieces}
            for doc in [d for d in tokens if d not in left]:
                del tokens[doc], names[doc]
            held = sum(n for _, _, n in open_pieces)
            for at in range(0, len(out), 5000):
                columns = zip(*out[at : at + 5000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, arrow_types, strict=True)], names=schema.names
                )

        arrow_types = None
        for batch in batches:
            arrow_types = [batch.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = array("I", encode(value.as_py() or ""))
                ids.append(end_id)
                names[n_docs], tokens[n_docs] = i, ids.tobytes()
                open_pieces.append((n_docs, 0, len(ids)))
                n_docs += 1
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield from rows(last=False)
        if open_pieces:
            yield from rows(last=True)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all rows of ``documents``, with a checksum of their token ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
