"""Toxicity by class-conditional Kneser-Ney models of words and word pairs.

Toxic and ordinary texts each get a model.  As usual with this smoothing, an expression counts once for each context it
occurs in, here each text, so one text that repeats it proves little.  A class's counts are lowered by discounts that
follow from the counts of counts, and what that frees is shared out by the counts that both classes have in common.
So an expression that no toxic text has is less likely there by one factor, whatever it is, and is not stored:
the model holds the expressions of at least ``LEAST_TEXTS`` toxic texts, and grows with these.

Each word is judged with the one before it if the model knows the pair, else by itself.  The mean of the
log-likelihood ratios over the text, and that of its ``PEAK`` most toxic places, are turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_TEXTS = 3
PEAK = 2
BLOCK = 1 << 20
_FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256))
_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``, a run of letters in lower case."""
    data = text.lower().encode("utf-8", "replace").translate(_FOLD)
    out, start = [np.array([], np.uint64)], 0
    while start < len(data):
        stop = data.find(b"\0", start + BLOCK)  # blocks end between words
        stop = len(data) if stop < 0 else stop
        part = np.frombuffer(data, np.uint8, stop - start, start)
        letter = part != 0
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        starts = np.flatnonzero(first)
        if len(starts):
            part = part[starts[0]:].astype(np.uint64)
            place = np.arange(len(part)) - np.repeat(starts - starts[0], np.diff(starts, append=stop - start))
            words = np.add.reduceat(part * _POWERS[place & 255], starts - starts[0]) * _MIX
            out.append(words ^ (words >> np.uint64(32)))
        start = stop
    return np.concatenate(out)


def expressions(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``text`` and of its pairs of successive words."""
    words = word_hashes(text)
    pairs = (words[:-1] * _MIX + words[1:]) * _MIX
    return words, pairs ^ (pairs >> np.uint64(32))


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from the numbers of expressions with count 1 to 4."""
    n = np.maximum(counts_of_counts.astype(float), 1)
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(i - (i + 1) * share * n[i] / n[i - 1], 0.1 * i, 0.9 * i) for i in (1, 2, 3))])


def log_ratio(toxic: np.ndarray, ordinary: np.ndarray, totals: tuple[float, float], taken: tuple[np.ndarray, np.ndarray],
              freed: tuple[float, float]) -> np.ndarray:
    """Log-likelihood of expressions in toxic texts less that in ordinary ones, by the numbers of texts that have them.

    For each class: ``totals`` sums the numbers of all expressions, ``taken`` has the discounts, ``freed`` the share that they free.
    """
    shared = (toxic + ordinary) / sum(totals)
    likelihood = [np.maximum(n - d[np.minimum(n, 3)], 0) / total + f * shared for n, total, d, f in zip((toxic, ordinary), totals, taken, freed)]
    return np.log(likelihood[0]) - np.log(likelihood[1])


@dataclass(frozen=True)
class Ratios:
    """Log ratios of the known expressions of one length, sorted by hash, and the one of all others.

    ``without`` has the ratios that follow from the counts less those of the ``apart`` texts, NaN where these are too few.
    """

    known: np.ndarray
    ratio: np.ndarray
    other: float
    without: np.ndarray | None = None

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.known[at] == hashes, self.ratio[at]

    def of_the_rest(self) -> Ratios:
        """The ratios as if the texts set apart had not been counted."""
        kept = ~np.isnan(self.without)
        return Ratios(self.known[kept], self.without[kept], self.other)


@dataclass(frozen=True)
class ToxicityModel:
    """Ratios of words and of pairs, and ``weights`` of the logistic curve."""

    words: Ratios
    pairs: Ratios
    weights: np.ndarray

    def features(self, text: str) -> tuple[float, float]:
        """Mean log ratio of the places of ``text``, and that of the ``PEAK`` highest ones."""
        words, pairs = expressions(text)
        if not len(words):
            return 0.0, 0.0
        known, ratio = self.words.find(words)
        ratio = np.where(known, ratio, self.words.other)
        known, of_pair = self.pairs.find(pairs)
        ratio[1:][known] = of_pair[known]
        size = min(PEAK, len(ratio))
        return float(ratio.mean()), float(np.partition(ratio, len(ratio) - size)[-size:].mean())

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ [1.0, *self.features(text)], -30, 30))))


COUNTS = "length int, hash bigint, known boolean, texts bigint, apart bigint"
GROUP = 2_000_000  # expressions that are counted at once


def apart() -> Column:
    """True for a fifth of the texts, always the same for copies; the logistic curve is fitted on them by the counts of the others."""
    return F.pmod(F.xxhash64("text"), F.lit(5)) == 0


def count_expressions(texts: DataFrame, wanted: list[np.ndarray] | None = None) -> DataFrame:
    """How many texts have each expression: ``length``, ``hash`` and ``texts`` of those ``wanted``, else of those in ``LEAST_TEXTS`` or more.

    All others are summed up in rows with a null hash, one for each number ``n`` of texts up to 5 (or more): ``expressions`` is how many they are.
    ``apart`` is the part of ``texts`` that comes from texts set apart.
    """
    def table(place: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        length, is_apart = divmod(place, 2)
        hashes, n = np.unique(np.concatenate([np.array([], np.uint64), *parts]), return_counts=True)
        known = np.zeros(len(n), bool) if wanted is None else np.isin(hashes, wanted[length], assume_unique=True)
        columns = np.full(len(n), length, np.int32), hashes.view(np.int64), known, n.astype(np.int64), n.astype(np.int64) * is_apart
        return pa.record_batch([pa.array(c) for c in columns], names=["length", "hash", "known", "texts", "apart"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [[] for _ in range(4)], 0
        for batch in batches:
            for text, is_apart in zip(*batch.columns):
                for length, hashes in enumerate(expressions(text.as_py())):
                    found[2 * length + is_apart.as_py()].append(np.unique(hashes))
                    size += len(hashes)
                if size >= GROUP:
                    yield from map(table, range(4), found)
                    found, size = [[] for _ in range(4)], 0
        yield from map(table, range(4), found)

    counted = texts.select("text", apart()).mapInArrow(count, COUNTS).groupBy("length", "hash", "known").agg(F.sum("texts").alias("texts"), F.sum("apart").alias("apart"))
    single = F.col("texts") >= LEAST_TEXTS if wanted is None else F.col("known")
    return (counted.groupBy("length", F.when(single, F.col("hash")).alias("hash"), F.least("texts", F.lit(5)).alias("n"))
            .agg(F.count(F.lit(1)).alias("expressions"), F.sum("texts").alias("texts"), F.sum("apart").alias("apart")).checkpoint())


def _smoothing(counts: DataFrame) -> tuple[list[np.ndarray], list[float], list[int], list[int]]:
    """By length: the discounts, the share of all counts that they free, the sum of all counts, and that without texts set apart."""
    sizes, sums, rest = np.zeros((2, 5)), [0, 0], [0, 0]
    for r in counts.groupBy("length", "n").agg(F.sum("expressions").alias("all"), F.sum("texts").alias("sum"), F.sum("apart").alias("apart")).collect():
        sizes[r["length"], r["n"] - 1] = r["all"]
        sums[r["length"]] += r["sum"]
        rest[r["length"]] += r["sum"] - r["apart"]
    taken = [discounts(n) for n in sizes]
    return taken, [float(n @ d[[1, 2, 3, 3, 3]] / max(total, 1)) for d, n, total in zip(taken, sizes, sums)], sums, rest


def expression_ratios(toxic: DataFrame, ordinary: DataFrame) -> list[Ratios]:
    """The ratios of words and of pairs, from the ``text`` of toxic and of ordinary rows."""
    in_toxic = count_expressions(toxic)
    known = in_toxic.filter("hash IS NOT NULL").select("length", "hash", "texts", F.expr("texts - apart").alias("rest"))
    hashes = known.select("length", "hash").toPandas()
    in_ordinary = count_expressions(ordinary, [hashes["hash"][hashes["length"] == i].to_numpy(np.int64).view(np.uint64) for i in range(2)])
    also = in_ordinary.filter("hash IS NOT NULL").select("length", "hash", F.col("texts").alias("ordinary"), F.expr("texts - apart").alias("ordinary_rest"))
    both = known.join(also, ["length", "hash"], "left").fillna(0, ["ordinary", "ordinary_rest"]).toPandas()
    smoothing, found = [_smoothing(in_toxic), _smoothing(in_ordinary)], []
    for length in range(2):
        taken, freed, sums, rest = zip(*([x[length] for x in of_class] for of_class in smoothing))
        part = both[both["length"] == length].sort_values("hash", key=lambda h: h.to_numpy(np.int64).view(np.uint64))
        if not all(sums):
            found.append(Ratios(np.array([], np.uint64), np.array([]), 0.0, np.array([])))
            continue
        n, ordinary_n, n_rest, ordinary_rest = (part[c].to_numpy(np.int64) for c in ("texts", "ordinary", "rest", "ordinary_rest"))
        # What no toxic text has gets the freed share of what both classes have, and is about that likely in ordinary ones.
        other = float(np.log(freed[0]))
        ratio = log_ratio(n, ordinary_n, sums, taken, freed).astype(np.float32)
        counted = n_rest >= LEAST_TEXTS
        without = np.full(len(n), np.float32(np.nan))
        without[counted] = log_ratio(n_rest[counted], ordinary_rest[counted], np.maximum(rest, 1), taken, freed)
        found.append(Ratios(part["hash"].to_numpy(np.int64).view(np.uint64), ratio, other, without))
    return found


def fit_logistic(features: DataFrame, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic curve, the constant first, from the columns ``mean``, ``peak`` and ``toxic``; zeros without rows."""
    rows = features.count()
    if not rows:
        return np.zeros(3)
    data = VectorAssembler(inputCols=["mean", "peak"], outputCol="features").transform(features)
    curve = LogisticRegression(labelCol="toxic", family="binomial", regParam=ridge / rows).fit(data)
    return np.array([curve.intercept, *curve.coefficients])


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from rows labelled 0 or 1; rows without a text or label are left out.

    The expressions of all rows are counted.  The logistic curve is fitted on all rows ``apart``, measured by the counts of
    the others, since a text's own counts would flatter it.  With no rows every score is one half.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.filter(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    ratios = expression_ratios(rows.filter("toxic = 1"), rows.filter("toxic = 0"))
    plain = ToxicityModel(*(r.of_the_rest() for r in ratios), np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([plain.features(t.as_py()) for t in batch.column(0)]).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)], names=["mean", "peak", "toxic"])

    weights = fit_logistic(rows.filter(apart()).mapInArrow(measure, "mean double, peak double, toxic int").checkpoint())
    return ToxicityModel(*(replace(r, without=None) for r in ratios), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: likelier toxic) of every row; a null text scores like an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(score, f"`{id_col}` {kind}, score double")
