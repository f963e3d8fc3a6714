import random
import zlib

import numpy as np

from stowage.llm.quality_classifier import isotonic, score_quality
from stowage.llm.text_statistics import STATISTICS, text_statistics
from stowage.llm.toxicity import fit_chain, score_toxicity
from tests.llm.rows import documents, frame, prose, words


def test_quality_is_learnt_from_other_documents(spark):
    draw = random.Random(3)
    # Bad texts are made up: marks after every word, or each word said many times.
    bad = [lambda: " ".join(f"{w}$$" for w in words(draw, 60)), lambda: " ".join(w for w in words(draw, 12) for _ in range(6))]
    rows = [(i, prose(draw, 80) if i % 3 else bad[i % 2](), "xx", "s", 0) for i in range(600)]
    labels = spark.createDataFrame([(i, float(i % 3 > 0)) for i in range(600)] + [(7, None), (None, 1.0)], "doc_id long, label double")
    scores = score_quality(frame(spark, rows + [(None, None, None, None, None), (900, "", "xx", "s", 0)]), labels).collect()
    assert len(scores) == 602 and all(0 <= r["score"] <= 1 for r in scores)
    held = [r for r in scores if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in [*range(600), 900] if zlib.crc32(str(i).encode()) % 5 == 0}
    right = [r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held if r["doc_id"] < 600]
    assert np.mean(right) > 0.95
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in scores)


def test_without_labels_all_scores_are_even(spark):
    labels = spark.createDataFrame([], "doc_id long, label double")
    assert {r["score"] for r in score_quality(frame(spark, documents()), labels).collect()} == {0.5}
    assert score_quality(frame(spark, documents()).limit(0), labels).count() == 0


def test_isotonic_steps_rise_and_keep_the_mean():
    draw = np.random.default_rng(1)
    x, n = np.arange(50.0), draw.integers(1, 9, 50).astype(float)
    good = np.minimum(n, np.round(n * np.clip(x / 50 + draw.normal(0, 0.3, 50), 0, 1)))
    at, share = isotonic(x, good, n)
    assert (np.diff(share) > 0).all() and (np.diff(at) > 0).all()
    assert 0 <= share[0] and share[-1] <= 1


def test_statistics_of_odd_texts():
    for text in (None, "", " \n", "x", "ß" * 9, "a\n" * 10_000):
        assert len(text_statistics(text)) == len(STATISTICS)


def test_toxic_documents_are_found_by_words_and_stems(spark):
    draw = random.Random(9)
    # Invented insults: one fixed word and one stem with many endings.
    insult = lambda: draw.choice(["grobbel", "zwackel" + "".join(words(draw, 1))])
    rows = []
    for i in range(900):
        text = words(draw, 60)
        if i % 5 == 0:
            for _ in range(draw.randint(1, 4)):
                text.insert(draw.randrange(60), insult())
        rows.append((i, " ".join(text), "xx", "s", 0))
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(500)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    scores = score_toxicity(frame(spark, rows + [(None, None, None, None, None), (901, "", "xx", "s", 0)]), labels).collect()
    assert len(scores) == 902
    unseen = [r for r in scores if r["doc_id"] is not None and r["doc_id"] >= 500]
    found = {r["doc_id"] for r in unseen if r["toxic"] >= 0.5}
    assert found == {i for i in range(500, 900) if i % 5 == 0}
    assert all(r["toxic"] < 0.5 for r in scores if r["doc_id"] is None)


def test_labels_that_teach_nothing(spark):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert {r["toxic"] for r in score_toxicity(frame(spark, documents()), known).collect()} == {0.0}


def test_clashing_columns_and_empty_tables(spark):
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    docs = frame(spark, documents()).withColumnsRenamed({"lang": "toxic", "source": "fold", "n_chars": "statistics"})
    assert score_toxicity(docs, labels).count() == docs.count()
    assert score_toxicity(docs.limit(0), labels).count() == 0
    good = labels.select("doc_id", labels["quality"].alias("label"))
    assert score_quality(docs, good).count() == docs.count()
    assert score_quality(docs.limit(0), good).count() == 0


def test_later_models_use_earlier_probabilities():
    draw = np.random.default_rng(5)
    words_seen = np.column_stack([draw.integers(0, 2, (400, 3)), np.ones(400)]).astype(float)
    first = words_seen[:, 0]
    chain = fit_chain(["a", "b", "c"], words_seen, {"first": first, "second": first * words_seen[:, 1]}, np.arange(400) % 4)
    assert len(chain.weights["second"]) == len(chain.weights["first"]) + 1
    out = chain.probabilities(words_seen)
    assert ((out["second"] > 0.5) == (first * words_seen[:, 1] > 0.5)).all()
