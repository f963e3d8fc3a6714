"""Numbers that describe how a text is written, whatever its language."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = [
    "log_words", "word_length", "distinct_words", "commonest_word", "doubled_words", "repeated_pairs",
    "capitals", "digits", "symbols", "exclamations", "stops", "non_ascii", "marked_words", "lone_marks",
    "log_lines", "repeated_lines", "line_length",
]

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>@^~=+_\\/{}[]"
_STOPS = b".,;:?"
_ASCII = bytes(range(128))
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_UNMARKED = _MARKS.translate(None, b".,'-")


def text_statistics(text: str | None) -> list[float]:
    """The :data:`STATISTICS` of a text; all 0 for a text without words."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    size = sum(map(len, words))

    def share(characters: bytes) -> float:
        return (len(data) - len(data.translate(None, characters))) / size

    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        math.log1p(n),
        size / n,
        # Long texts repeat more words: compare with what their length leads one to expect.
        len(counts) / n**0.85,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - pairs / max(n - 1, 1),
        share(_CAPITALS),
        share(_DIGITS),
        share(_SYMBOLS),
        share(b"!"),
        share(_STOPS),
        1 - (len(data) - len(data.translate(None, _ASCII))) / len(data),
        sum(w[-1] in _UNMARKED for w in words) / n,
        sum(len(w) == 1 and w in _MARKS for w in words) / n,
        math.log1p(len(lines)),
        1 - len(set(lines)) / len(lines),
        math.log1p(size / len(lines)),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def statistics_of(text: Column) -> Column:
    """An array of the :data:`STATISTICS` of each text."""
    return _statistics(F.coalesce(text, F.lit("")))
