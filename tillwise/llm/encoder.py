"""Token ids of whole texts by the byte-level BPE file of the tokenizers library.

The merges are applied by tiktoken, which joins the pair whose token comes first in the
merge list.  That gives the ids of the tokenizers library if every token of the vocabulary encodes to itself,
as trained vocabularies do, at a sixth of the time.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# The split pattern of this kind of vocabulary: contractions, words, numbers, signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# tiktoken's split gives up on white space of several hundred thousand characters.
_LONG_SPACE = 100_000
_LONG_SPACE_RUN = re.compile(r"(?<!\s)\s{%d}" % _LONG_SPACE)


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts without adding tokens; strings of special tokens in a text become these tokens."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        signs, vocabulary = byte_signs(), content["model"]["vocab"]
        # tiktoken numbers the bytes and then the merges in their order; ``ids`` has the vocabulary's number of each.
        ranks = {bytes([b]): b for b in range(256)}
        ids = [vocabulary[c] for c, _ in sorted(signs.items(), key=lambda x: x[1])]
        for merge in content["model"]["merges"]:
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            if ranks.setdefault(bytes(signs[c] for c in token), len(ids)) == len(ids):
                ids.append(vocabulary[token])
        special = {t["content"]: len(ids) + i for i, t in enumerate(content.get("added_tokens", []))}
        ids += [t["id"] for t in content.get("added_tokens", [])]
        self.ids = np.array(ids, np.uint32)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > _LONG_SPACE and _LONG_SPACE_RUN.search(text):
            return np.array(_library(self.path).encode(text, add_special_tokens=False).ids, np.uint32)
        if self.special and self.special.search(text):
            return self.ids[self.encoding.encode(text, allowed_special="all")]
        found = self.encoding.encode_ordinary(text)
        return self.ids[np.array(found, np.intp)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file; a worker keeps it between tasks."""
    return TextEncoder(path)


@lru_cache(maxsize=2)
def _library(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
