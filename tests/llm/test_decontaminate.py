import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql import functions as F

from stowage.llm import decontaminate
from stowage.llm.decontaminate import SeedIndex, drop_contaminated, find_overlaps, plain_words
from tests.llm.rows import documents, frame, words


def benchmark():
    draw = random.Random(6)
    return [(i, " ".join(words(draw, n))) for i, n in enumerate([8, 15, 20, 40, 60, 60])] + [(90, "too short to say much"), (91, None), (3, None)]


def replaced(text, every):
    return " ".join("instead" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def planted():
    """Made-up documents that hold items of the benchmark, whole, in part or with replaced words."""
    draw, items = random.Random(7), dict(benchmark()[:6])
    around = lambda text: f"{' '.join(words(draw, 30))} {text} {' '.join(words(draw, 30))}"
    leaks = [(1000 + i, around(t), i) for i, t in items.items()]
    leaks += [(1100 + i, around(replaced(t, 6).upper()), i) for i, t in items.items() if i]
    leaks += [(1200, around(items[4].replace(" ", ", ")), 4), (1201, around(" ".join(items[5].split()[20:40])), 5), (1202, items[3], 3)]
    clean = [(2000, around(" ".join(items[4].split()[:8]))), (2001, around(" ".join(sorted(items[5].split())))), (2002, "too short to say much")]
    return leaks, clean


def test_planted_passages_are_found_and_others_are_not(spark, monkeypatch):
    leaks, clean = planted()
    rows = documents() + [(i, t, "xx", "s", 0) for i, t, *_ in leaks + clean]
    docs, items = frame(spark, rows), frame(spark, benchmark(), "item_id long, text string")
    expected = {(i, item) for i, _, item in leaks}
    assert {(r["doc_id"], r["item_id"]) for r in find_overlaps(docs, items).collect()} == expected
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(leaks)
    # The same in several blocks.
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    assert {(r["doc_id"], r["item_id"]) for r in find_overlaps(docs, items).collect()} == expected
    assert drop_contaminated(docs, items).count() == len(rows) - len(leaks)


def overlap(text, item):
    """Whether any alignment of the two has enough agreeing words, by trying them all."""
    text, item = plain_words(text), plain_words(item)
    for shift in range(1 - len(item), len(text)):
        same = [0 <= shift + i < len(text) and text[shift + i] == w for i, w in enumerate(item)]
        if 5 * sum(same) >= 4 * len(item):
            return True
        if sum(same) >= 13:
            stretches = (same[i:j] for i in range(len(same)) for j in range(i + 13, len(same) + 1))
            if any(sum(x) >= 13 and 5 * sum(x) >= 4 * len(x) for x in stretches):
                return True
    return False


def test_the_same_overlaps_as_by_trying_every_alignment(spark):
    draw, items = random.Random(8), dict(benchmark()[:6])
    rows = []
    for i in range(150):  # made-up leaks: a part of an item with some words replaced
        source = items[draw.randrange(6)].split()
        start = draw.randrange(len(source) - 6)
        part = source[start : start + draw.randint(6, 40)]
        share = draw.choice([0, 0.1, 0.2, 0.3])
        part = ["instead" if draw.random() < share else w for w in part]
        rows.append((i, " ".join([*words(draw, 10), *part, *words(draw, 10)]), "xx", "s", 0))
    expected = {(i, n) for i, text, *_ in rows for n, item in items.items() if overlap(text, item)}
    found = find_overlaps(frame(spark, rows), frame(spark, benchmark(), "item_id long, text string")).select("doc_id", "item_id").collect()
    assert 30 < len(expected) < 140
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_only_the_last_block_s_index_is_kept(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(broadcast(self, value)) or sent[-1])
    docs, items = frame(spark, documents()), frame(spark, benchmark(), "item_id long, text string")
    for search in (find_overlaps, drop_contaminated):
        sent.clear()
        search(docs, items)
        kept = [index._jbroadcast.isValid() for index in sent]
        assert len(kept) > 2 and kept == [False] * (len(kept) - 1) + [True]


def test_an_overlap_says_where_it_is():
    text = " ".join(f"w{i}" for i in range(40))
    assert SeedIndex([("x", text)]).find("before it , " + text + " after") == [("x", 2, 40, 40)]
    assert SeedIndex([]).find(text) == []


def test_a_part_with_scattered_replaced_words_is_found():
    item = [f"w{i}" for i in range(40)]
    part = ["instead" if i in (3, 9, 15) else w for i, w in enumerate(item[:20])]
    assert SeedIndex([("x", " ".join(item))]).find(" ".join(["before", *part, "after"])) == [("x", 1, 20, 17)]


@given(st.lists(st.sampled_from([True, True, True, False]), min_size=13, max_size=45))
def test_any_stretch_that_agrees_enough_counts(same):
    index = SeedIndex([("x", " ".join(f"w{i}" for i in range(60)))])
    numbers = np.where(same, index.items[0][: len(same)], 0)
    agreed, start, length = index._overlap(numbers, 0, 0)
    stretches = [same[i:j] for i in range(len(same)) for j in range(i + 1, len(same) + 1)]
    assert agreed == max((sum(s) for s in stretches if 5 * sum(s) >= 4 * len(s)), default=0)
    assert agreed == sum(same[start : start + length]) and 5 * agreed >= 4 * length


def test_replaced_words_never_hide_a_passage_from_all_masks():
    masks = [(len(m), int(m, 2)) for m in decontaminate.MASKS]
    for n in range(8, 16):
        for same in range(1 << n):
            if 5 * same.bit_count() >= 4 * n:
                assert any(same >> p & mask == mask for size, mask in masks for p in range(n - size + 1)), f"{same:0{n}b}"


def test_no_benchmark_and_no_documents(spark):
    docs, items = frame(spark, documents()), frame(spark, benchmark(), "item_id long, text string")
    assert find_overlaps(docs, items.limit(0)).count() == 0
    assert drop_contaminated(docs.withColumn("overlaps", F.lit(1)), items.limit(0)).count() == docs.count()
    assert find_overlaps(docs.limit(0), items).count() == 0
