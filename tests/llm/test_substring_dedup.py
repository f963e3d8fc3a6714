import random

from stowage.llm.substring_dedup import drop_repeated_passages
from tests.llm.rows import documents, frame, ordered, words


def expected(rows):
    split = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for doc_id, w in split:
        for i in range(len(w) - 49):
            if doc_id is not None:
                k = tuple(w[i : i + 50])
                first[k] = min(first.get(k, doc_id), doc_id)
    out = []
    for doc_id, w in split:
        gone = {j for i in range(len(w) - 49) if doc_id is not None and first[tuple(w[i : i + 50])] < doc_id for j in range(i, i + 50)}
        kept = [x for j, x in enumerate(w) if j not in gone]
        out.append((doc_id, b" ".join(kept).decode(), len(w), len(w) - len(kept)))
    return out


def passages():
    """Documents that share stretches of a few long passages: nested, shifted, repeated and just too short."""
    draw = random.Random(8)
    sources = [words(draw, 300) for _ in range(4)]
    rows = []
    for i in range(60):
        text = words(draw, draw.randint(0, 80))
        for _ in range(draw.randint(0, 3)):
            source, at = draw.choice(sources), draw.randint(0, 250)
            text += source[at : at + draw.choice([30, 49, 50, 51, 75, 120, 300])] + words(draw, draw.randint(0, 30))
        rows.append((600 + draw.randint(0, 50), " ".join(text), "xx", "s", 0))
    rows.append((700, "la " * 200, "xx", "s", 0))
    rows.append((701, "la " * 60 + "end", "xx", "s", 0))
    return rows


def test_repeated_passages_go_exactly(spark):
    rows = documents() + passages()
    assert ordered(drop_repeated_passages(frame(spark, rows)).collect()) == ordered(expected(rows))


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark, documents()).withColumnsRenamed({"lang": "paths", "source": "variant"})
    assert drop_repeated_passages(docs).columns == ["doc_id", "kept", "n_words", "n_removed"]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
