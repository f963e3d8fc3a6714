import random
import struct
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowage.llm import packing
from stowage.llm.packing import _cost, balanced, pack_documents
from stowage.llm.tokens import default_vocabulary, encoder
from tests.llm.rows import documents, frame

# Strings made up to be awkward to split: runs of white space, other scripts, symbols, special tokens.
# The last is longer than tiktoken's stack can take.
AWKWARD = ["  a   b\n\n c \t\r\n", "I'll don't WE'RE", "日本語 текст ١٢٣ ½", "🙂🙂 é   x\x1c\x85", "<|endoftext|> x", "a" * 300, "\x00\x7f", "x" + " " * 2_000_000 + "y"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_those_of_the_vocabulary_s_library():
    texts = AWKWARD + [t for _, t, *_ in documents() if t]
    with open(default_vocabulary(), encoding="utf-8") as f:
        encode = encoder(f.read())
    assert [encode(t) for t in texts] == library_ids(texts)
    assert encode("a<|endoftext|>") == [64, 50256]


def check(pieces, rows, length):
    """Every token lies in one piece, sequences have no gaps and need no padding."""
    texts = defaultdict(list)
    for (doc_id, *_), ids in zip(rows, library_ids([r[1] or "" for r in rows]), strict=True):
        texts[doc_id].append([*ids, 0])
    covered, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        ids = list(struct.unpack(f"<{p['length']}I", p["ids"]))
        assert any(len(t) == p["doc_tokens"] and t[p["start"] : p["start"] + p["length"]] == ids for t in texts[p["doc_id"]])
        covered[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert covered == {d: sum(map(len, t)) for d, t in texts.items()}
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end == length or end < length and end & (end - 1) == 0


def test_all_tokens_are_packed_once(spark, monkeypatch):
    rows = documents() + [(800 + i, t, "xx", "s", 0) for i, t in enumerate(AWKWARD)]
    docs = frame(spark, rows).withColumnsRenamed({"lang": "ids", "source": "start"})
    check(pack_documents(docs).collect(), rows, 1024)
    monkeypatch.setattr(packing, "GROUP_TOKENS", 3000)
    check(pack_documents(docs, length=256).collect(), rows, 256)
    assert pack_documents(docs.limit(0)).count() == 0


@given(st.lists(st.integers(1, 63), min_size=1, max_size=80))
def test_sequences_fill_exactly(sizes):
    total = sum(sizes)
    capacities = [64] * (total // 64) + ([total % 64] if total % 64 else [])
    placed = balanced([(i, 0, n) for i, n in enumerate(sizes)], capacities)
    assert [sum(n for *_, n in s) for s in placed] == capacities


def test_no_document_is_cut_while_a_sequence_has_room_for_it():
    capacities = [8] * 40 + [64]
    placed = balanced([(i, 0, n) for i, n in enumerate(capacities)], capacities)
    assert [[n for *_, n in s] for s in placed] == [[n] for n in capacities]


def test_sequences_cost_about_the_same():
    draw = random.Random(2)
    sizes = [draw.choice([20, 60, 150, 300, 450]) for _ in range(2000)]
    sizes.append(1024 - sum(sizes) % 1024)
    placed = balanced([(i, 0, n) for i, n in enumerate(sizes)], [1024] * (sum(sizes) // 1024))
    costs = sorted(sum(_cost(n) for *_, n in s) for s in placed)
    in_order, now, room = [], 0.0, 1024
    for n in sizes:
        while n:
            part = min(n, room)
            now, room, n = now + _cost(part), room - part, n - part
            if not room:
                in_order.append(now)
                now, room = 0.0, 1024

    def spread(xs):
        mean = sum(xs) / len(xs)
        return sum((x - mean) ** 2 for x in xs)

    assert spread(costs) < spread(in_order)
