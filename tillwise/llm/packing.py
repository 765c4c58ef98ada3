"""Packing of documents into training sequences by the sum-of-squares rule.

Whole windows are cut off a document first.  What is left goes, at once and without a look at later
documents, into a partly filled window: the one whose new fill level makes the sum of squared
numbers of windows at each level smallest.  So no level collects windows, and
for nearly every size there is a window that it fills.

Each task packs the documents of its partition, so no text is shuffled.  The windows
that are still open at its end are laid end to end and cut anew; the last
ids, fewer than a window, make sequences of powers of two.  Nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.encoder import text_encoder

MAX_OPEN = 4096  # windows; with 1024 ids each they take 16 MB
BATCH_IDS = 1_000_000
# Numbers of the sequences of one task
TASK_BITS = 33

Piece = tuple[object, int, int, np.ndarray]  # document, ids before the piece, ids of the document, ids


class Packer:
    """Packs documents online into windows of ``capacity`` ids, numbered from ``first``."""

    def __init__(self, capacity: int, first: int = 0, max_open: int = MAX_OPEN):
        self.capacity, self.next, self.max_open = capacity, first, max_open
        self.count = np.zeros(capacity + 1, np.int64)  # open windows at each fill level
        self.open: dict[int, list[list[Piece]]] = {}
        self.done: list[tuple[int, int, Piece]] = []  # sequence, offset, piece
        self.done_ids = 0

    def add(self, document: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(document, start, len(ids), ids[start:start + self.capacity])])
        if whole < len(ids):
            self._place((document, whole, len(ids), ids[whole:].copy()))
            if self.count.sum() > self.max_open:
                for piece in self._relay():
                    self._place(piece)

    def fill_level(self, size: int) -> int:
        """The level of the window that takes ``size`` more ids; 0 is a new one, and among equals the fullest wins."""
        count, last = self.count, self.capacity - size
        # Half the change of the sum of squares.  Empty and full windows count in no level.
        change = count[size:] - count[:last + 1] + 1.0
        change[0] -= 0.5
        change[last] -= 0.5
        change[1:][count[1:last + 1] == 0] = np.inf
        return last - int(change[::-1].argmin())

    def _place(self, piece: Piece) -> None:
        size = len(piece[3])
        level = self.fill_level(size)
        window = self.open[level].pop() if level else []
        window.append(piece)
        self.count[level] -= level > 0
        if level + size == self.capacity:
            self._emit(window)
        else:
            self.count[level + size] += 1
            self.open.setdefault(level + size, []).append(window)

    def _emit(self, window: list[Piece]) -> None:
        offset = 0
        for piece in window:
            self.done.append((self.next, offset, piece))
            offset += len(piece[3])
        self.done_ids += offset
        self.next += 1

    def _relay(self) -> list[Piece]:
        """Lays the open windows end to end and cuts them at every full window; returns what is left."""
        window, room = [], self.capacity
        for _, windows in sorted(self.open.items(), reverse=True):
            for document, start, total, ids in (p for w in windows for p in w):
                while len(ids) >= room:
                    self._emit([*window, (document, start, total, ids[:room])])
                    start, ids, window, room = start + room, ids[room:], [], self.capacity
                if len(ids):
                    window.append((document, start, total, ids))
                    room -= len(ids)
        self.open, self.count[:] = {}, 0
        return window

    def close(self) -> None:
        """Empties the open windows; the last sequences have powers of two of ids."""
        rest = self._relay()
        left = sum(len(p[3]) for p in rest)
        while left:
            room, window = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                document, start, total, ids = rest.pop(0)
                window.append((document, start, total, ids[:room]))
                if len(ids) > room:
                    rest.insert(0, (document, start + room, total, ids[room:]))
                room -= len(window[-1][3])
            self._emit(window)

    def take(self) -> list[tuple[int, int, Piece]]:
        """The pieces of the sequences that were finished since the last call."""
        done, self.done, self.done_ids = self.done, [], 0
        return done


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document: ``id_col``, ``start``, ``doc_tokens``, ``sequence_id``, ``offset``, ``token_ids``.

    A document is the ids of its text and ``end_id``.  ``start`` counts its ids before the piece, ``doc_tokens`` all of them,
    and ``offset`` the ids before the piece in its sequence.  Sequences have ``capacity`` ids, but for at most as many short ones per
    task as ``capacity`` has binary digits, which have a power of two.  A null or empty text is ``end_id`` alone; rows
    that repeat an id are documents of their own, and an empty table has no pieces.

    A task holds the ids of one batch of texts and of at most ``MAX_OPEN`` open windows.
    """

    def batch_of(rows: list[tuple[int, int, Piece]], kind: pa.DataType) -> pa.RecordBatch:
        sequence, offset, pieces = zip(*rows)
        document, start, total, ids = zip(*pieces)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
        return pa.record_batch([pa.array(document, kind), *(pa.array(x, pa.int64()) for x in (start, total, sequence, offset)), tokens], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = text_encoder(tokenizer_path), None
        packer = Packer(capacity, TaskContext.get().partitionId() << TASK_BITS)
        for batch in batches:
            kind = batch.column(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(document, np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)))
                if packer.done_ids >= BATCH_IDS:
                    yield batch_of(packer.take(), kind)
        packer.close()
        if packer.done:
            yield batch_of(packer.take(), kind)

    names = [id_col, "start", "doc_tokens", "sequence_id", "offset", "token_ids"]
    kind = docs.schema[id_col].dataType.simpleString()
    ddl = f"`{id_col}` {kind}, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids array<int>"
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(pack, ddl)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``token_ids`` of each sequence, from the pieces that ``pack_documents`` returns."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))
