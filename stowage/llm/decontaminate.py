"""Finding benchmark passages in training documents by spaced seeds.

A seed is a mask over a few successive words: some positions count, others
are ignored. Document windows and benchmark windows that agree at the counted
positions meet by hash, even where an ignored word was replaced. Each hit
fixes an alignment of the document with a benchmark item; the words around it
are then compared one by one, and a stretch counts as an overlap when enough
of its words agree.

The benchmark is small beside the corpus: it is taken in blocks of bounded
size, each sent to the tasks, which pass over the documents where they lie.
A block's result is written and its index given up before the next one is
built, so a benchmark of any size takes the memory of one block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.common import free_name, saved
from stowage.sources.tables import read_table

# Counted positions of each mask. Any 8 to 15 words of which MIN_AGREEMENT agree meet one of them, and so does
# any longer passage: cut into parts of 8 to 15 words, at least one part agrees as much as the whole.
MASKS = ["111111", "1111011", "1110111", "1101111", "11011011", "111000111", "110101011"]
# A passage overlaps when so many words agree, or MIN_AGREEMENT of a shorter item.
MIN_WORDS = 13
MIN_AGREEMENT = 0.8
# Items with fewer words say nothing and are ignored.
MIN_ITEM_WORDS = 8
# Characters of benchmark items taken at a time. A block's index is about 15 times as large.
BLOCK_CHARS = 5_000_000

_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
_SPAN = max(map(len, MASKS))
_FILTER_BITS = 24


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text regardless of case, without ASCII punctuation."""
    return (text or "").casefold().encode().translate(_PUNCTUATION).split()


class SeedIndex:
    """The seeds of a block of benchmark items, to be searched with document texts."""

    def __init__(self, items: list[tuple[object, str | None]]):
        words = [(i, plain_words(text)) for i, text in items]
        words = [(i, w) for i, w in words if len(w) >= MIN_ITEM_WORDS]
        self.names = [i for i, _ in words]
        # Words are numbered from 1; 0 stands for any word that no item has.
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, ws in words for w in ws}), 1)}
        self.items = [np.array([self.numbers[w] for w in ws], dtype=np.int32) for _, ws in words]
        draw = np.random.default_rng(7)
        self.codes = draw.integers(1, 1 << 63, len(self.numbers) + 1, dtype=np.uint64)
        self.factors = draw.integers(1, 1 << 63, _SPAN, dtype=np.uint64) | np.uint64(1)
        seeds, owners, places = [], [], []
        for n, item in enumerate(self.items):
            for hashes in self._hashes(item):
                seeds.append(hashes)
                owners.append(np.full(len(hashes), n, dtype=np.int32))
                places.append(np.arange(len(hashes), dtype=np.int32))
        self.seeds = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds = self.seeds[order]
        self.owners = np.concatenate(owners)[order] if owners else np.empty(0, np.int32)
        self.places = np.concatenate(places)[order] if places else np.empty(0, np.int32)
        # Most windows match nothing: a table of the hashes' leading bits says so at once.
        self.some = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.some[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def _hashes(self, numbers: np.ndarray) -> list[np.ndarray]:
        """For each mask, a hash of the counted words at every position."""
        codes = self.codes[numbers]
        terms = [codes * f for f in self.factors]
        out = []
        for mask in MASKS:
            n = max(len(codes) - len(mask) + 1, 0)
            out.append(sum((terms[p][p : p + n] for p, on in enumerate(mask) if on == "1"), np.zeros(n, np.uint64)))
        return out

    def find(self, text: str | None) -> list[tuple[object, int, int, int]]:
        """``(item, first word, words, words that agree)`` of the best overlap with each item."""
        words = plain_words(text)
        if len(words) < len(MASKS[0]) or not self.items:
            return []
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        diagonals = set()
        for hashes in self._hashes(numbers):
            at = np.flatnonzero(self.some[hashes >> np.uint64(64 - _FILTER_BITS)])
            if len(at):
                low = np.searchsorted(self.seeds, hashes[at], "left")
                high = np.searchsorted(self.seeds, hashes[at], "right")
                for p, a, b in zip(at[high > low], low[high > low], high[high > low], strict=True):
                    diagonals.update((int(o), int(p - q)) for o, q in zip(self.owners[a:b], self.places[a:b], strict=True))
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in diagonals:
            agreed, start, length = self._overlap(numbers, item, shift)
            if agreed >= min(MIN_WORDS, math.ceil(MIN_AGREEMENT * len(self.items[item]))):
                best[item] = max(best.get(item, (0, 0, 0)), (agreed, -start, length))
        return [(self.names[i], -start, length, agreed) for i, (agreed, start, length) in sorted(best.items())]

    def _overlap(self, numbers: np.ndarray, item: int, shift: int) -> tuple[int, int, int]:
        """The stretch of the alignment with most agreeing words: agreeing words, first word, length.

        That is all of it if the item agrees as a whole. Otherwise it is a stretch of which
        :data:`MIN_AGREEMENT` agree, its first and last word included.
        """
        first, last = max(0, shift), min(len(numbers), shift + len(self.items[item]))
        same = numbers[first:last] == self.items[item][first - shift : last - shift]
        if same.sum() >= MIN_AGREEMENT * len(self.items[item]):
            return int(same.sum()), first, last - first
        # Enough of a stretch agrees if it ends no lower than it starts. The longest one has most agreeing words.
        height = np.round(np.concatenate([[0.0], np.cumsum(same - MIN_AGREEMENT)]), 6)
        highest_after = np.maximum.accumulate(height[::-1])
        ends = len(height) - 1 - np.searchsorted(highest_after, height, "left")
        start = int(np.argmax(ends - np.arange(len(ends))))
        agreeing = start + np.flatnonzero(same[start : ends[start]])
        if not len(agreeing):
            return 0, first, 0
        return len(agreeing), first + int(agreeing[0]), int(agreeing[-1] - agreeing[0]) + 1


def _searching(index: Broadcast) -> Callable[[pd.Series], pd.Series]:
    names = ("item_id", "start", "n_words", "n_agree")

    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, x, strict=True)) for x in index.value.find(t)] for t in texts], dtype=object)

    return search


def _blocks(items: Iterator[Row]) -> Iterator[list[tuple]]:
    """Items in blocks of about :data:`BLOCK_CHARS` characters."""
    block, size = [], 0
    for item in items:
        block.append(tuple(item))
        size += len(item[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searches(benchmark: DataFrame, item_id: str, item_text: str, text: Column) -> Iterator[tuple[Column, bool]]:
    """For each block of the benchmark, the overlaps of ``text`` with it as an array column, and whether it is the last.

    Each column but the last works only until the next one is asked for.
    """
    items = benchmark.select(item_id, item_text).where(F.col(item_text).isNotNull()).distinct()
    kind = T.ArrayType(
        T.StructType(
            [
                T.StructField("item_id", benchmark.schema[item_id].dataType),
                T.StructField("start", T.LongType()),
                T.StructField("n_words", T.LongType()),
                T.StructField("n_agree", T.LongType()),
            ]
        )
    )
    blocks = _blocks(items.toLocalIterator())
    block = next(blocks, None)
    while block:
        index = benchmark.sparkSession.sparkContext.broadcast(SeedIndex(block))
        block = next(blocks, None)
        yield F.pandas_udf(_searching(index), kind)(text), not block
        if block:
            index.destroy()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that overlap; clean documents have none.

    Columns: ``doc_id``, ``item_id``, ``start`` (first overlapping word of the
    document, from 0), ``n_words`` and ``n_agree`` (words of the overlap, and those that agree).
    Each row of ``docs`` is searched by itself, repeated rows and NULL ids included; NULL and
    empty texts, and items under :data:`MIN_ITEM_WORDS` words, overlap nothing.
    """
    found = None
    for search, last in _searches(benchmark, item_id, item_text, F.col(text)):
        part = docs.select(F.col(doc_id).alias("doc_id"), F.explode(search).alias("o")).select("doc_id", "o.*")
        if not last:
            part = saved(part, "overlaps")
        found = part if found is None else found.unionByName(part)
    if found is None:
        none = F.lit(None)
        found = docs.select(
            F.col(doc_id).alias("doc_id"),
            none.cast(benchmark.schema[item_id].dataType).alias("item_id"),
            *(none.cast("long").alias(c) for c in ("start", "n_words", "n_agree")),
        ).limit(0)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that overlap no benchmark item, with all their columns."""
    # Two hashes with different seeds: 128 bits tell any number of texts apart.
    hashes = [F.xxhash64(F.col(text)), F.xxhash64(F.lit(1), F.col(text))]
    h1, h2 = free_name(docs, "text_hash_1"), free_name(docs, "text_hash_2")
    clean, found = docs, None
    for search, last in _searches(benchmark, item_id, item_text, F.col(text)):
        overlaps = free_name(docs, "overlaps")
        searched = docs.withColumn(overlaps, search)
        if last:
            clean = searched.where(F.size(overlaps) == 0).drop(overlaps)
        else:
            part = saved(searched.where(F.size(overlaps) > 0).select(hashes[0].alias(h1), hashes[1].alias(h2)).distinct(), "overlapping-texts")
            found = part if found is None else found.unionByName(part)
    if found is not None:
        clean = clean.join(found, (hashes[0] == F.col(h1)) & (hashes[1] == F.col(h2)), "left_anti")
    return clean


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps of all rows of ``documents`` with the items of ``benchmark``."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
