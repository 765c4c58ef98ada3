"""Stretches of words that repeat with a period, such as looped output or filler.

A run of period q covers several points of the grid 0, q, 2q, ..., and what stands at two of these
that follow each other agrees.  So for each q only neighbours on the grid are compared, and how far both
agree, to the right and to the left, gives the run.

How far the words from i and j on agree comes from a difference cover: among any two places and their
successors there is soon a step at which both are sample places.  Up to there the words are compared; from there the
answer is a minimum over the sorted suffixes of the sample places, which a table of
minima holds ready.  Most neighbours differ in the first words, so only texts with a run in sight have their samples sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 16
COVER = np.array([0, 1, 2, 5, 8])  # every difference modulo PERIOD is one of two of these
GROUP_WORDS = 1_000_000
MIN_LENGTH = 24
MIN_REPEATS = 3

_RANK = np.full(PERIOD, -1)
_RANK[COVER] = np.arange(len(COVER))
_SAMPLED = _RANK >= 0
# Steps to the first place where i and j are both samples, by their remainders
_STEPS = np.array([[next(d for d in range(PERIOD) if _SAMPLED[(i + d) % PERIOD] and _SAMPLED[(j + d) % PERIOD]) for j in range(PERIOD)] for i in range(PERIOD)])


class CommonExtensions:
    """How far a sequence agrees with itself from two places on, for many pairs of places at once.

    ``words`` are numbers from 0 on; a negative one equals no other word, not even its like.
    """

    def __init__(self, words: np.ndarray):
        # Beyond the end, and at negative words, nothing agrees.
        self.words = np.concatenate([words, np.full(2 * PERIOD, -1, words.dtype)])
        self.words[self.words < 0] = -1 - np.arange(np.count_nonzero(self.words < 0))
        n = len(words) // PERIOD + 1
        self.places = (np.arange(n)[:, None] * PERIOD + COVER).ravel()
        self._sort()

    def _sort(self) -> None:
        """Sorts the suffixes of the sample places and prepares the minima of their common lengths."""
        places, m = self.places, len(self.places)
        order = np.arange(m)
        for back in range(PERIOD - 1, -1, -1):
            order = order[np.argsort(self.words[places[order] + back], kind="stable")]
        new = np.zeros(m, bool)
        for ahead in range(PERIOD):
            column = self.words[places[order] + ahead]
            new[1:] |= column[1:] != column[:-1]
        rank = np.empty(m, np.int64)
        rank[order] = new.cumsum()
        # Twice as many words each time: a sample's next PERIOD words start at the sample len(COVER) further on.
        levels, step = [rank], len(COVER)
        while levels[-1].max(initial=0) < m - 1:
            after = np.full(m, -1)
            after[:m - step] = levels[-1][step:]
            key = levels[-1] * (m + 1) + after + 1
            levels.append(np.unique(key, return_inverse=True)[1])
            step *= 2
        self.rank = levels[-1]
        order = np.empty(m, np.int64)
        order[self.rank] = np.arange(m)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(m - 1, np.int64)
        for level, known in reversed(list(enumerate(levels))):
            same = (left < m) & (right < m)
            same[same] = known[left[same]] == known[right[same]]
            common[same] += PERIOD << level
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
        inside = np.flatnonzero((left < m) & (right < m))
        self._compare(places[left[inside]], places[right[inside]], inside, common, np.full(len(inside), PERIOD))
        self.minima = [common]
        while 2 << len(self.minima) - 1 <= m - 1:
            half, last = 1 << len(self.minima) - 1, self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, which: np.ndarray, common: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Adds to ``common[which]`` how many of the next ``steps`` words agree; returns where all of them do."""
        whole = []
        for step in range(PERIOD + 1):
            done = steps == step
            whole.append(which[done])
            same = ~done
            same[same] = self.words[i[same] + step] == self.words[j[same] + step]
            i, j, which, steps = i[same], j[same], which[same], steps[same]
            if not len(which):
                break
            common[which] += 1
        return np.concatenate(whole)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common part from ``i`` and from ``j`` on, ``i`` below ``j``."""
        common = np.zeros(len(i), np.int64)
        steps = _STEPS[i % PERIOD, j % PERIOD]
        reached = self._compare(i, j, np.arange(len(i)), common, steps)
        if len(reached):
            a, b = (x[reached] + steps[reached] for x in (i, j))
            a, b = (self.rank[x // PERIOD * len(COVER) + _RANK[x % PERIOD]] for x in (a, b))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level).tolist():
                here = level == k
                table = self.minima[k]
                common[reached[here]] += np.minimum(table[low[here]], table[high[here] - (1 << k)])
        return common


def _grid(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, few: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of the grid neighbours whose next ``few`` words agree.

    The texts stand one after the other, the longest first, so only the first part matters for a long period.
    """
    places, periods = [np.array([], np.int64)], [np.array([], np.int64)]
    longest = int(sizes[0]) if len(sizes) else 0
    reach = np.searchsorted(-sizes, -MIN_REPEATS * np.arange(1, longest // MIN_REPEATS + 1), side="right")
    for period, texts in enumerate(reach.tolist(), 1):
        end = int(starts[texts - 1] + sizes[texts - 1])
        same = np.flatnonzero(words[:end - period:period] == words[period:end:period]) * period
        for ahead in range(1, few):
            if not len(same):
                break
            same = same[(same + period + ahead < end)]
            same = same[words[same + ahead] == words[same + period + ahead]]
        if len(same):
            places.append(same)
            periods.append(np.full(len(same), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Runs of each text (an array of word numbers): rows of start, length and smallest period, by start, then period.

    A run has at least ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods, and no word beside it continues the period.
    """
    order = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
    sizes = np.array([len(texts[t]) for t in order], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a word between two texts that equals no other
    words = np.concatenate([np.append(texts[t], -1) for t in order] or [np.array([], np.int64)]).astype(np.int64)
    words[words < 0] = -1 - np.arange(np.count_nonzero(words < 0))
    # From the first grid point of a run on at least so many words agree.
    least = min(max(q, MIN_LENGTH - 2 * q + 1) for q in range(1, MIN_LENGTH))
    places, periods = _grid(words, starts, sizes, least)
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    if not len(places):
        return found
    # Only the texts with a run in sight are sorted.
    text = np.searchsorted(starts, places, side="right") - 1
    seen = np.unique(text)
    part = np.concatenate([words[starts[t]:starts[t] + sizes[t] + 1] for t in seen])
    shift = np.cumsum(sizes[seen] + 1) - sizes[seen] - 1
    at = np.searchsorted(seen, text)
    i = places - starts[text] + shift[at]
    right = CommonExtensions(part)(i, i + periods)
    back = len(part) - i  # the place before i, read from the end
    left = CommonExtensions(part[::-1])(back - periods, back)
    length = left + periods + right
    run = length >= np.maximum(MIN_LENGTH, MIN_REPEATS * periods)
    rows = np.column_stack([at, i - left - shift[at], length, periods])[run]
    rows = rows[np.lexsort(rows.T[::-1])]
    # A period's multiples find the same stretch again.
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[first]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    for t, part in zip(seen.tolist(), np.split(rows, np.searchsorted(rows[:, 0], np.arange(1, len(seen))))):
        found[order[t]] = part[:, 1:]
    return found


def keep_first_periods(n_words: int, runs: np.ndarray) -> np.ndarray:
    """True for each word that no run repeats: those outside runs and in the first period of each, unless another one repeats them."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return change[:-1].cumsum() == 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` of every run, all in words, by start, then period.
    ``collapsed`` is the text without the repetitions, its words joined by single spaces.  Words are what stands between ASCII white
    space.  A null or empty text has no runs and collapses to an empty one; repeated rows give repeated results.

    A task holds about ``GROUP_WORDS`` words at a time, or one longer text with about 200 bytes for each of its words.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, group = 0, 0, []
            for row, text in enumerate(batch.column(1)):
                group.append((text.as_py() or b"").split())
                size += len(group[-1])
                if size >= GROUP_WORDS or row == batch.num_rows - 1:
                    yield results(batch.column(0).slice(start, len(group)), group)
                    start, size, group = row + 1, 0, []

    def results(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        number: dict[bytes, int] = {}
        for words in texts:
            number.update(dict.fromkeys(words))
        number = {w: i for i, w in enumerate(number)}
        found = find_runs([np.fromiter(map(number.__getitem__, words), np.int32, len(words)) for words in texts])
        rows, collapsed = [], []
        for words, runs in zip(texts, found):
            rows.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
            if len(runs):
                words = [words[i] for i in np.flatnonzero(keep_first_periods(len(words), runs)).tolist()]
            collapsed.append(b" ".join(words))
        return pa.record_batch([ids, pa.array(rows, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())], names=[id_col, "runs", "collapsed"])

    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(search, f"`{id_col}` {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
