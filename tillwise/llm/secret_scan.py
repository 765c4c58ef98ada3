"""Scan for secrets with Spark SQL functions alone.

Three patterns find credentials of known form.  Other keys are found by their
randomness: every long string of key characters is read through a sliding window
whose character counts, and from them its Shannon entropy, are updated with each step.
Each character class has its own limit, since sixteen hexadecimal digits
can't reach the entropy of sixty-four base64 signs.  An allow-list suppresses
strings that look random and are no secret.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and the least length.
KNOWN_FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of fewer digits is no match, and the rest of it isn't either.
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
ENTROPY = "entropy"
BLOCK = 256
STRETCH = 4096
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character class, pattern of the whole string, and the bits a character above which a window is random.
CLASSES = [
    ("hexadecimal", r"^[0-9a-fA-F-]+$", 3.0),
    ("letters", r"^[A-Za-z_/+=-]+$", 4.1),
    ("alphanumeric", r"^[A-Za-z0-9]+$", 3.6),
    ("base64", r"^.+$", 3.8),
]
# Numbers, UUIDs, digests of published files, and keys of documentation.
ALLOWED = [
    r"^[0-9_/+=-]+$",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"EXAMPLE",
]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Array of ``start``, ``end`` (code points, end exclusive) and ``value`` of the leftmost matches that don't overlap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between the matches tells where they stand.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(done: Column, part: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + F.length(part["gap"])
        value = F.coalesce(part["value"], F.lit(""))  # the last gap has no match after it
        return F.concat(done, F.array(F.struct(at.alias("start"), (at + F.length(value)).alias("end"), part["value"].alias("value"))))

    def in_blocks(parts: Column) -> Column:
        # An array that grows is copied each time, so it grows by blocks, which are then moved to their places.
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda at: F.aggregate(F.slice(parts, at, BLOCK), empty, place))
        return _bind(blocks, moved)

    def moved(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda b: F.element_at(b, -1)["end"])
        starts = F.aggregate(ends, F.array(F.lit(0)), lambda s, end: F.concat(s, F.array(F.element_at(s, -1) + end)))
        return _bind(starts, lambda s: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda m: _moved_by(m, F.get(s, i))))))

    return F.when(text.rlike(pattern), F.filter(_bind(parts, in_blocks), lambda m: m["value"].isNotNull())).otherwise(empty)


def _moved_by(match: Column, by: Column) -> Column:
    return F.struct((match["start"] + by).alias("start"), (match["end"] + by).alias("end"), match["value"].alias("value"))


def _known_form(text: Column, rank: int) -> Column:
    """The matches of one of the known forms that are long enough."""
    kind, pattern, group, least = KNOWN_FORMS[rank]

    def long_enough(m: Column) -> Column:
        return F.length(F.regexp_extract(m["value"], pattern, group)) >= least

    return F.transform(F.filter(_matches(text, pattern), long_enough), lambda m: _span(m, rank, kind))


def _span(match: Column, rank: int, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` successive ASCII characters of ``value``."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def of_codes(codes: Column) -> Column:
        first = F.slice(codes, 1, window)
        counts = F.transform(F.sequence(F.lit(0), F.lit(127)), lambda code: F.size(F.filter(first, lambda c: c == code)))
        return _bind(counts, lambda counts: slide_over(codes, counts))

    def slide_over(codes: Column, counts: Column) -> Column:
        def slide(state: Column, at: Column) -> Column:
            gone, come = F.element_at(codes, at), F.element_at(codes, at + window)
            n_gone, n_come = F.element_at(state["counts"], gone + 1), F.element_at(state["counts"], come + 1)
            changed = state["total"] - weight(n_gone) + weight(n_gone - 1) - weight(n_come) + weight(n_come + 1)
            total = F.when(gone == come, state["total"]).otherwise(changed)
            counts = F.transform(state["counts"], lambda n, code: n + (code == come).cast("int") - (code == gone).cast("int"))
            return F.struct(counts.alias("counts"), total.alias("total"), F.least(state["least"], total).alias("least"))

        total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + weight(n))
        begin = F.struct(counts.alias("counts"), total.alias("total"), total.alias("least"))
        steps = F.when(F.size(codes) > window, F.sequence(F.lit(1), F.size(codes) - window)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, begin, slide, lambda s: F.lit(math.log2(window)) - s["least"] / window)

    return _bind(F.transform(F.filter(F.split(value, "", -1), lambda c: c != ""), lambda c: F.ascii(c)), of_codes)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``id_col`` and ``secrets`` of every row: an array of ``start``, ``rank``, ``end`` and ``kind``, in that order.

    Positions are code points, the end exclusive.  ``rank`` orders the kinds:
    assign, access, hex, entropy.  Matches of the known forms always stay; a random string
    is added unless it lies within one of them or matches a pattern of ``allowed``.
    A null or empty text has an empty array; repeated rows give repeated results.  Long texts and long random strings are
    read whole, in time that grows with their length.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    known = [_known_form(F.col("_text"), rank) for rank in range(len(KNOWN_FORMS))]

    def limit(value: Column) -> Column:
        return F.coalesce(*[F.when(value.rlike(pattern), bits) for _, pattern, bits in CLASSES])

    def is_random(m: Column) -> Column:
        near = F.get(F.col("_near"), F.floor(m["start"] / STRETCH).cast("int"))
        inside = F.exists(near, lambda k: (k["start"] <= m["start"]) & (m["end"] <= k["end"]))
        suppressed = F.lit(False)
        for pattern in allowed:
            suppressed = suppressed | m["value"].rlike(pattern)
        return ~suppressed & ~inside & (peak_entropy(m["value"]) >= limit(m["value"]))

    added = F.transform(F.filter(_matches(F.col("_text"), CANDIDATE), is_random),
                        lambda m: _span(m, len(KNOWN_FORMS), ENTROPY))
    rows = rows.withColumn("_known", F.concat(*known))
    # The known matches that reach into each stretch of the text
    stretches = F.sequence(F.lit(0), F.floor(F.length("_text") / STRETCH).cast("int"))
    rows = rows.withColumn("_near", F.transform(stretches, lambda i: F.filter("_known", lambda k: (k["start"] < (i + 1) * STRETCH) & (k["end"] > i * STRETCH))))
    return rows.select(id_col, F.array_sort(F.concat("_known", added)).alias("secrets"))
