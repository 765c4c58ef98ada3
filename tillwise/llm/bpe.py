"""Byte-pair encoding and decoding as streaming transducers.

Merges apply in the order of the merge list, so a token is final only when no text to
come can change it.  How far such a change reaches back follows from the merge list:
a merge across the end of the known text takes in its left part, and only a later merge whose
right part begins with that one can carry the change on.  The longest such chain is the
lookahead.  A text is read window by window.  Merges never cross the end of a word, so all tokens up to the last one in
a window are final.  In a run without such an end, tokens that end a lookahead before
the end of the window are emitted, and the rest is encoded again with what follows.  So memory doesn't grow with the text.

Decoding joins the bytes of the tokens and turns them into text with an incremental
UTF-8 decoder, which keeps at most three bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.encoder import SPLIT, byte_signs, text_encoder

# The first characters after a match can still make it longer or shorter: contractions have up to three.
SPLIT_LOOKAHEAD = 3
BLOCK = 1 << 16
BATCH_IDS = 1_000_000
_WORD_END = re.compile(r"(?<=\S)(?=\s)")


class MergeList:
    """The merges of a vocabulary, and the lookahead that they need."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        signs = byte_signs()
        vocabulary = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.bytes_of = {number: t.encode() for t, number in self.special.items()}
        self.bytes_of |= {n: bytes(signs[c] for c in t) for t, n in vocabulary.items() if n not in self.bytes_of}
        self.of_byte = [vocabulary[c] for c, _ in sorted(signs.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        reach: dict[bytes, int] = {}  # by left part: how far back its longest chain goes
        self.lookahead = 0
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self.merges[pair] = rank, vocabulary[left + right]
            a, b = self.bytes_of[pair[0]], self.bytes_of[pair[1]]
            back = len(a) + max(reach.get(b[:i], 0) for i in range(1, len(b) + 1))
            reach[a] = max(reach.get(a, 0), back)
            self.lookahead = max(self.lookahead, back)

    def merge(self, data: bytes) -> list[int]:
        """Token ids of ``data``: the pair of lowest rank is joined first, among equals the leftmost."""
        ids = [self.of_byte[b] for b in data]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(*merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapq.heapify(queue)
        while queue:
            _, joined, i, pair = heapq.heappop(queue)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue  # one of the two went into another token
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if (p := (joined, ids[k])) in merges:
                    heapq.heappush(queue, (*merges[p], i, p))
            h = before[i]
            if h >= 0 and (p := (ids[h], joined)) in merges:
                heapq.heappush(queue, (*merges[p], h, p))
        return [n for n in ids if n >= 0]

    def encode_run(self, data: bytes) -> Iterator[int]:
        """Token ids of one match of the split pattern, emitted as soon as they are stable."""
        start, window = 0, 4 * self.lookahead
        while len(data) - start > window:
            end = start
            for number in self.merge(data[start:start + window]):
                if end + len(self.bytes_of[number]) > start + window - self.lookahead:
                    break
                end += len(self.bytes_of[number])
                yield number
            start = end
        yield from self.merge(data[start:])

    def encode(self, text: str) -> Iterator[int]:
        """Token ids of ``text`` without special tokens; it is split block by block."""
        start = 0
        while start < len(text):
            size = BLOCK
            while True:
                stop = start + size
                whole = stop >= len(text)
                end = start
                for match in SPLIT.finditer(text, start, min(stop, len(text))):
                    if not whole and match.end() > stop - SPLIT_LOOKAHEAD:
                        break
                    yield from self.encode_run(match.group().encode("utf-8", "replace"))
                    end = match.end()
                if end > start or whole:
                    break
                size *= 2  # one match fills the block
            start = end

    def decode(self, numbers: Iterable[int]) -> str:
        """The text of token ids, special ones included; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = list(numbers)
        get = self.bytes_of.__getitem__
        parts = [decoder.decode(b"".join(map(get, numbers[i:i + BLOCK]))) for i in range(0, len(numbers), BLOCK)]
        return "".join(parts) + decoder.decode(b"", True)


@lru_cache(maxsize=2)
def load_merges(path: str) -> MergeList:
    """The merge list of a tokenizer file; a worker keeps it between tasks."""
    return MergeList(path)


def encode_stream(text: str, path: str) -> Iterator[np.ndarray]:
    """Token ids of ``text``, window by window; strings of special tokens become these tokens."""
    encoder, start = text_encoder(path), 0
    while start < len(text):
        stop = min(start + BLOCK, len(text))
        if stop < len(text):
            ends = [m.end() for m in _WORD_END.finditer(text, max(start + 1, stop - 1000), stop)] or [m.end() for m in _WORD_END.finditer(text, start + 1, stop)]
            if not ends:
                # One run fills the window: its tokens come from the merge list and its lookahead.
                end = _WORD_END.search(text, stop)
                stop = end.end() if end else len(text)
                yield from _encode_run(text[start:stop], path)
                start = stop
                continue
            stop = ends[-1]
        yield encoder.encode(text[start:stop])
        start = stop


def _encode_run(run: str, path: str) -> Iterator[np.ndarray]:
    special, merges = text_encoder(path).special, load_merges(path)
    for part in re.split(f"({special.pattern})", run) if special else [run]:
        if part in merges.special:
            yield np.array([merges.special[part]], np.uint32)
        else:
            yield np.fromiter(merges.encode(part), np.uint32)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) of every row; a null text counts as empty and has no tokens.

    With ``decoded_col`` the text that the ids decode to is returned in it, which spares ``decode_tokens`` a worker of its own.
    """
    names = [id_col, "token_ids", *([decoded_col] if decoded_col else [])]

    def table(ids: pa.Array, parts: list[np.ndarray], ends: list[int]) -> pa.RecordBatch:
        numbers = np.concatenate([np.array([], np.uint32), *parts]).view(np.int32)
        columns = [ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))]
        if decoded_col:
            merges = load_merges(tokenizer_path)
            columns.append(pa.array([merges.decode(numbers[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string()))
        return pa.record_batch(columns, names=names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, parts, ends = 0, [], [0]
            for row, text in enumerate(batch.column(1)):
                found = list(encode_stream(text.as_py() or "", tokenizer_path))
                parts += found
                ends.append(ends[-1] + sum(map(len, found)))
                if ends[-1] >= BATCH_IDS:
                    yield table(batch.column(0).slice(first, len(ends) - 1), parts, ends)
                    first, parts, ends = row + 1, [], [0]
            yield table(batch.column(0).slice(first, len(ends) - 1), parts, ends)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(encode, f"`{id_col}` {kind}, token_ids array<int>" + (f", `{decoded_col}` string" if decoded_col else ""))


def decode_tokens(tokens: DataFrame, tokenizer_path: str, tokens_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text of its ids in ``text_col`` (replaced if there); null ids give a null text."""
    names = [c for c in tokens.columns if c != text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_merges(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column(part.schema.names.index(tokens_col))
                texts = [merges.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in ids]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*names, text_col])

    rows = tokens.select(*[F.col(f"`{c}`") for c in names])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{schema}, `{text_col}` string")
