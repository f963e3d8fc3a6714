"""Finding toxic documents with a chain of linear classifiers.

Categories are learnt one after another: each model sees the words of a
document and the probabilities that the earlier models gave it. For training,
those probabilities come from models that have not seen the document, so that
later models learn how far earlier ones can be trusted.

Abuse often inflects one stem in many ways. Words are therefore also known by
their first letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import saved
from stowage.sources.tables import read_table

# Most labelled documents to learn from, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 10_000
# Words and stems that the models look at.
TERMS = 600
# How surely a term must tell toxic documents from others (a likelihood-ratio
# test): by chance, about one term in 100,000 gets this far.
MIN_EVIDENCE = 20.0
STEMS = (4, 6)
FOLDS = 4
RIDGE = 0.5
MIN_PROBABILITY = 0.5

_WORD = re.compile(r"\w+")
_VOCABULARY = 500_000

# What the labels tell apart, in the order of the chain; the last one decides.
CATEGORIES = {"toxic_junk": "toxic = 1 AND quality = 0", "toxic": "toxic = 1"}


def word_terms(word: str) -> list[str]:
    """A word and its stems, told apart by a mark."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


class TermFinder:
    """Finds which of the chosen terms a text has."""

    def __init__(self, terms: list[str]):
        self.numbers = {t: i for i, t in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def find(self, text: str | None) -> set[int]:
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            numbers = self.known.get(word)
            if numbers is None:
                if len(self.known) >= _VOCABULARY:
                    self.known.clear()
                numbers = self.known[word] = tuple(self.numbers[t] for t in word_terms(word) if t in self.numbers)
            found.update(numbers)
        return found

    def matrix(self, texts: list[str | None]) -> np.ndarray:
        """One row per text: which terms it has, and a constant."""
        out = np.zeros((len(texts), len(self.numbers) + 1))
        out[:, -1] = 1
        for row, text in zip(out, texts, strict=True):
            row[list(self.find(text))] = 1
        return out


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, by Newton's method."""
    weights, penalty = np.zeros(x.shape[1]), RIDGE * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6  # the last column is the constant, or near it in effect
    for _ in range(steps):
        p = _probability(x, weights)
        slope = x.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


@dataclass
class ToxicityChain:
    terms: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, words: np.ndarray) -> dict[str, np.ndarray]:
        """Each category's probability for rows of :meth:`TermFinder.matrix`."""
        out: dict[str, np.ndarray] = {}
        for name, weights in self.weights.items():
            out[name] = _probability(np.column_stack([*out.values(), words]), weights)
        return out


def fit_chain(terms: list[str], words: np.ndarray, targets: dict[str, np.ndarray], folds: np.ndarray) -> ToxicityChain:
    """Fit a model per category, in order. ``folds`` numbers the part, below :data:`FOLDS`, that each row belongs to."""
    earlier: list[np.ndarray] = []
    weights = {}
    for name, y in targets.items():
        x = np.column_stack([*earlier, words])
        weights[name] = logistic(x, y)
        unseen = np.zeros(len(y))
        for fold in range(FOLDS):
            if (folds == fold).any():
                unseen[folds == fold] = _probability(x[folds == fold], logistic(x[folds != fold], y[folds != fold]))
        earlier.append(unseen)
    return ToxicityChain(terms, weights)


def _split_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text, with its label."""
    for batch in batches:
        terms, labels = [], []
        for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = {t for w in set(_WORD.findall((text or "").lower())) for t in word_terms(w)}
            terms.extend(own)
            labels.extend([label] * len(own))
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(labels, pa.int32())], names=["term", "label"])


def telling_terms(sample: DataFrame, label: str) -> list[str]:
    """The terms whose presence tells most about ``label`` (0 or 1) in ``sample`` (``text`` and labels)."""
    totals = sample.agg(F.sum(label).alias("hits"), F.count(F.lit(1)).alias("docs")).first()
    hits = totals["hits"] or 0
    if hits in (0, totals["docs"]):
        return []
    counts = sample.select("text", F.col(label).cast("int")).mapInArrow(_split_terms, "term string, label int").groupBy("term")
    counts = counts.agg(F.sum("label").alias("hit"), F.count(F.lit(1)).alias("n"))

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    rate = hits / max(totals["docs"], 1)
    evidence = surprise(F.col("hit"), F.col("n") * rate) + surprise(F.col("n") - F.col("hit"), F.col("n") * (1 - rate))
    best = counts.withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(TERMS)
    return [r["term"] for r in best.select("term").collect()]


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str]) -> ToxicityChain | None:
    """Learn ``categories`` (name and SQL condition on the columns of ``labels``) from labelled documents.

    At most :data:`TRAINING_DOCUMENTS` documents are used, an even draw from
    all labelled ones; the last category chooses the terms. Labels that leave a category open count as
    "no". ``None`` if no document has the last category, or all do.
    """
    *_, last = categories
    marks = labels.select(
        F.col("doc_id").alias("labelled_id"), *(F.coalesce(F.expr(c), F.lit(False)).cast("int").alias(n) for n, c in categories.items())
    ).where("labelled_id IS NOT NULL")
    drawn = marks.groupBy("labelled_id").agg(*(F.max(n).alias(n) for n in categories))
    # The draw is bounded, so it can be sent to the documents instead of shuffling them.
    drawn = saved(drawn.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_DOCUMENTS), "drawn-labels")
    sample = saved(
        docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).select(
            F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"), "text", *categories
        ),
        "training-documents",
    )
    terms = telling_terms(sample, last)
    finder = TermFinder(terms)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has = [sorted(finder.find(t)) for t in batch.column("text").to_pylist()]
            columns = [batch.column(n) for n in ("fold", *categories)]
            yield pa.RecordBatch.from_arrays([pa.array(has, pa.list_(pa.int32())), *columns], names=["has", "fold", *categories])

    rows = sample.mapInArrow(found, ", ".join(["has array<int>", *(f"{n} int" for n in ("fold", *categories))])).collect()
    targets = {n: np.array([r[n] for r in rows], dtype=float) for n in categories}
    if not rows or targets[last].min() == targets[last].max():
        return None
    words = np.zeros((len(rows), len(terms) + 1))
    words[:, -1] = 1
    for row, r in zip(words, rows, strict=True):
        row[r["has"]] = 1
    return fit_chain(terms, words, targets, np.array([r["fold"] for r in rows]))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and the probability of each category.

    NULL and empty texts have no words and score as such; repeated rows score alike; further
    columns are ignored. An empty table gives no rows. If the labels
    teach nothing (none, or all the same), every probability is 0.
    """
    docs = docs.select("doc_id", "text")
    chain = learn_toxicity(docs, labels, categories)
    finder = TermFinder(chain.terms if chain else [])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                if chain:
                    scores = chain.probabilities(finder.matrix(part.column("text").to_pylist()))
                else:
                    scores = {n: np.zeros(part.num_rows) for n in categories}
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(scores[n]) for n in categories)], names=["doc_id", *categories]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, ", ".join([f"doc_id {id_type}", *(f"{n} double" for n in categories)]))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``documents`` that are more likely toxic than not, with their probabilities."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("toxic") >= MIN_PROBABILITY)
