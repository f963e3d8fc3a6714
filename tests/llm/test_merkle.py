import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import merkle
from stowage.llm.common import ascii_lower
from stowage.llm.merkle import log_position, prove, row_digest, verify_documents, write_log
from tests.llm.rows import documents, frame, ordered


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(digests):
    """The root, and for each leaf its siblings per level as (before, after)."""
    paths, owner = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, own in enumerate(owner):
            first = own // 8 * 8
            paths[i].append(("".join(digests[first:own]), "".join(digests[own + 1 : first + 8])))
        digests = [sha("".join(digests[i : i + 8])) for i in range(0, len(digests), 8)]
        owner = [own // 8 for own in owner]
    return digests[0], paths


def proven(rows, tampered):
    """Plain proofs of all rows, with trees kept in lists."""
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    built = []
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        built.append(tree([leaf(*r) for r in by_lang[lang]]))
    root, tops = tree([subroot for subroot, _ in built])
    out = []
    for lang, (subroot, paths), top in zip(langs, built, tops, strict=True):
        for row, path in zip(by_lang[lang], paths, strict=True):
            folded = leaf(row[0], tampered(row), *row[2:])
            for before, after in path + top:
                folded = sha(before + folded + after)
            out.append((row[0], leaf(*row), subroot, root, sha("".join(b + a for b, a in path + top)), folded, folded == root))
    return out


def lowered(row):
    changed = row[0] is not None and row[1] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
    return "".join(c.lower() if c.isascii() else c for c in row[1]) if changed else row[1]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_those_of_trees_in_lists(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    draw = random.Random(2)
    rows = documents() + [(1000 + i, f"Text {i}", draw.choice(["en", "en", "en", "fr", "É", ""]), None, i) for i in range(700)]
    rows += [(5000 + i, "One each", f"lang {i}", "s", 1) for i in range(9)]
    docs = frame(spark, rows).withColumn("leaf", F.lit("another column")).withColumn("index", F.lit(1))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    got = verify_documents(docs, ascii_lower(F.col("text")), tampered)
    expected = proven(rows, lowered)
    assert ordered(got.collect()) == ordered(expected)
    assert {r[-1] for r in expected} == {True, False}


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513, 4097, 5000])
def test_logs_are_in_postorder(spark, n):
    """Also for trees of one leaf more than a builder takes."""
    expected, stack = [], [-1, 0]

    def visit(level, index):
        if level:
            below = -(-n // 8 ** (level - 1))
            for child in range(index * 8, min(index * 8 + 8, below)):
                visit(level - 1, child)
        expected.append((level, index))

    while 8 ** (stack[0] + 1) < n:
        stack[0] += 1
    visit(stack[0] + 1, 0)
    at = {node: i for i, node in enumerate(expected)}
    assert all(log_position(n, level, index) == i for (level, index), i in at.items())
    assert np.array_equal(log_position(n, 0, np.arange(n)), [at[0, i] for i in range(n)])


def test_a_tree_over_several_builders(spark):
    n = 4099
    digests = [sha(str(i)) for i in range(n)]
    leaves = frame(spark, [("t", n, i, d) for i, d in enumerate(digests)], "tree string, leaves long, index long, digest string")
    log = write_log(leaves)
    root, paths = tree(digests)
    assert len(log.layers) == 2 and log.roots().first()["digest"] == root
    nodes = log.layers[0].unionByName(log.layers[1].where("level > 4"))
    assert [r["position"] for r in nodes.orderBy("position").collect()] == list(range(4099 + 513 + 65 + 9 + 2 + 1))
    some = leaves.where("index % 100 = 99 OR index > 4090").select("tree", "index")
    for r in prove(some, log).collect():
        assert r["proof"] == [part for pair in paths[r["index"]] for part in pair]


def test_one_row_and_none(spark):
    rows = [(1, "A", None, None, None)]
    docs = frame(spark, rows)
    got = verify_documents(docs, F.lit("B"), F.lit(True)).collect()
    own = leaf(*rows[0])
    assert [tuple(r) for r in got] == [(1, own, own, own, sha(""), leaf(1, "B", None, None, None), False)]
    assert verify_documents(docs.limit(0), F.lit("B"), F.lit(True)).count() == 0
    assert docs.select(row_digest(F.col("doc_id"), F.lit(None))).first()[0] == sha("1:1-")
