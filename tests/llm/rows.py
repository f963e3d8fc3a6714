"""Rows that the tests make up, and helpers to compare results."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ba", "do", "ke", "li", "mu", "na", "po", "ra", "si", "tu", "É", "ß"]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n)]


def prose(draw: random.Random, n: int) -> str:
    """Invented prose of ``n`` words in lines and with odd white space here and there."""
    return "".join(w + draw.choices([" ", ".\n", "  ", "\t"], [20, 3, 1, 1])[0] for w in words(draw, n))


def documents(seed: int = 1) -> list[tuple]:
    """Invented documents: prose with shared passages and lines, copies, and rows with every kind of gap."""
    draw = random.Random(seed)
    shared = [" ".join(words(draw, 70)) for _ in range(3)]
    texts: list[str | None] = []
    for _ in range(40):
        text = prose(draw, draw.choice([3, 12, 60, 200]))
        if draw.random() < 0.4:
            text += draw.choice(shared) + "\n" + prose(draw, 20)
        texts.append(text)
    texts += [texts[5], texts[5].upper(), texts[9], None, "", " \n\t ", "\n\n", "word", "a b c a b c " * 30, prose(draw, 8000)]
    rows = [(i, t, "xx", "hot" if i % 3 else f"s{i % 7}", len(t or "")) for i, t in enumerate(texts)]
    return [
        *rows,
        rows[4],  # a repeated row
        (6, "the same id with another text " + shared[0], None, None, None),
        (None, texts[7], "xx", "hot", 1),
        (None, None, None, None, None),
    ]


def frame(spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT) -> DataFrame:
    return spark.createDataFrame(rows, schema).repartition(3)


def ordered(rows) -> list[tuple]:
    """Rows as sorted tuples, NULLs last."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(type(x)), x) for x in r if not isinstance(x, dict)))
