import re

import pytest
import xxhash

from stowage.llm.components import components
from stowage.llm.simhash import fingerprint, linked_fingerprints, near_duplicate_groups, one_of_each_group
from tests.llm.rows import documents, frame, ordered

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_equal_a_plain_computation():
    for _, text, *_ in documents():
        assert fingerprint(text) == signed(plain_fingerprint(text))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_all_links_within_the_distance_are_found(spark, distance):
    import random

    draw = random.Random(distance)
    prints = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        prints.add(value)
        for _ in range(6):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
            prints.add(value)
    prints = sorted(map(signed, prints))
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    found = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
    assert {tuple(r) for r in found.collect()} == expected


def near_copies():
    rows = documents(5)
    long = next(t for _, t, *_ in rows if t and len(t.split()) > 150)
    return rows + [(500 + i, long + f" tail{i}", "xx", "s", 0) for i in range(25)]


def test_groups_equal_a_plain_search(spark):
    rows = near_copies()
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    distinct = sorted(set(prints))
    of = roots(distinct, [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 2])
    least = {}
    for (doc_id, *_), p in zip(rows, prints, strict=True):
        if doc_id is not None:
            least[of[p]] = min(least.get(of[p], doc_id), doc_id)
    expected = [(doc_id, signed(p), least.get(of[p])) for (doc_id, *_), p in zip(rows, prints, strict=True)]
    docs = frame(spark, rows)
    assert ordered(near_duplicate_groups(docs).collect()) == ordered(expected)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(of.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    expected = {n: r for n, r in roots({n for x in links for n in x}, links).items() if n != r}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r["a"]: r["b"] for r in found.collect()} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark, documents()).withColumnsRenamed({"lang": "row_hash", "source": "kept_id"})
    assert one_of_each_group(docs).columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0
