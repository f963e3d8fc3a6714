"""Token ids of a byte-level BPE vocabulary, as its own library gives them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken
from tokenizers import Tokenizer

# Public split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken splits texts much faster than ``tokenizers``, but its stack does not hold very long runs of white space.
LONG_SPACE = 10_000


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_ranks(spec: dict) -> dict[bytes, int]:
    """Token bytes and ids of a ``tokenizers`` JSON file, without its added tokens.

    The file writes each byte as a printable character: printable Latin-1
    bytes as themselves, the others as the code points from 256 on, in order.
    Ids follow the order of the merges, so they serve as merge ranks.
    """
    added = {t["content"] for t in spec.get("added_tokens", ())}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}


@cache
def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from texts to token ids, for the contents of a ``tokenizers`` JSON file. Kept for later tasks of the process.

    Ids are those that ``tokenizers`` gives without a template's special tokens: an added
    token's string in a text is that token. Texts that hold one, or a very long run of white
    space, go to ``tokenizers`` itself; all others to tiktoken.
    """
    spec = json.loads(vocabulary)
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(spec), special_tokens={}).encode_ordinary
    library = cache(lambda: Tokenizer.from_str(vocabulary))
    added = [t["content"] for t in spec.get("added_tokens", ())]
    long_space = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or len(text) >= LONG_SPACE and long_space.search(text):
            return library().encode(text, add_special_tokens=False).ids
        return fast(text)

    return encode
