"""Removal of boilerplate lines by their frequency within a site.

For each host, the pages containing a line are divided by all pages of the
host.  Lines above a ratio are navigation, notices and banners, and go.
The fewer letters a line has, the likelier it repeats by chance, as the lines of program code do, so the
ratio that it must exceed is the higher.
Exact and near copies of a page count as one page, so a document that was
copied often keeps its lines, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graph import connected_components
from tillwise.llm.simhash import fingerprints, links
from tillwise.operators.sizing import bounded_broadcast
from tillwise.session import checkpoint_dir

# One row holds the line hashes of a host: some hundred bytes.
MAX_BROADCAST_HOSTS = 100_000
# A fingerprint and its group take 16 bytes.
MAX_BROADCAST_PRINTS = 1_000_000
# Fingerprints that differ in so many bits at most belong to copies.
COPY_DISTANCE = 4
# Lines of so many letters and more don't repeat by chance.
FULL_LETTERS = 100
# The lowest bits of a line's key hold its letters, up to FULL_LETTERS.
LETTER_BITS = 127


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line)).bitwiseAND(~LETTER_BITS)


def _key_with_letters(line: Column) -> Column:
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    return _key(line).bitwiseOR(F.least(letters, F.lit(FULL_LETTERS)).cast("bigint"))


def needed_ratio(letters: Column, max_ratio: float) -> Column:
    """Share of a host's pages that a line of so many letters must exceed: 1 without letters, ``max_ratio`` from ``FULL_LETTERS`` on.

    In between, each letter lowers it by the same factor.
    """
    return F.pow(F.lit(max_ratio), letters / FULL_LETTERS)


def distinct_pages(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``host``, ``copies`` (the group of near copies) and ``keys`` (hashes and letters of the lines) of each page that differs in them."""
    checkpoint_dir(docs.sparkSession)
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col(text_col)), lambda x: F.trim(x) != ""), _key_with_letters))
    pages = docs.select(F.struct(F.col(host_col).alias("host"), keys.alias("keys")).alias("page"), F.col(text_col).alias("text"))
    pages = fingerprints(pages, "page", "text").select("page.*", "simhash").distinct().checkpoint()
    groups = bounded_broadcast(connected_components(links(pages.select("simhash").distinct(), COPY_DISTANCE)), MAX_BROADCAST_PRINTS)
    return (pages.join(groups, pages["simhash"] == groups["node"], "left")
            .select("host", F.coalesce("component", "simhash").alias("copies"), "keys"))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                      max_ratio: float = 0.005, min_pages: int = 5) -> DataFrame:
    """Boilerplate of each host: ``host``, ``line_key``, ``pages`` with the line, ``ratio``.

    A line counts once for each page, without the spaces around it; blank lines
    don't count, and all near copies of a page are one page.  It is boilerplate if a larger share of the host's
    pages than ``needed_ratio`` contains it, and at least ``min_pages`` of them do: on a smaller host all
    pages, if it has three or more.  Lines without a letter always stay.  Pages without a host
    form one group.  Counts are combined before the shuffle, so a host or
    a line with a large share of the corpus is no hot spot.
    """
    pages = distinct_pages(docs, host_col, text_col)
    totals = pages.select("host", "copies").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    lines = (pages.select("host", "copies", F.explode("keys").alias("line_key")).distinct()
             .groupBy("host", "line_key").agg(F.count(F.lit(1)).alias("pages"))
             .filter(F.col("pages") >= min(min_pages, 3)))
    totals = bounded_broadcast(totals.withColumnRenamed("host", "_host"), MAX_BROADCAST_HOSTS)
    return (lines.join(totals, F.col("host").eqNullSafe(F.col("_host")))
            .withColumn("ratio", F.col("pages") / F.col("host_pages"))
            .filter(F.col("pages") >= F.least(F.lit(min_pages), F.col("host_pages")))
            .filter(F.col("ratio") > needed_ratio(F.col("line_key").bitwiseAND(LETTER_BITS), max_ratio))
            .select("host", F.col("line_key").bitwiseAND(~LETTER_BITS).alias("line_key"), "pages", "ratio"))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     max_ratio: float = 0.005, min_pages: int = 5) -> DataFrame:
    """``docs`` with ``text_col`` freed of its host's boilerplate lines, plus ``lines_dropped``.

    All rows and columns stay; a column named ``lines_dropped`` is replaced.  A
    null text stays null, and a text made of boilerplate alone becomes empty.
    A host has fewer than (lines of a page / ``max_ratio``) boilerplate lines, so
    they fit in one array for each host.
    """
    found = boilerplate_lines(docs, host_col, text_col, max_ratio, min_pages)
    by_host = found.groupBy(F.col("host").alias("of_host")).agg(F.collect_list("line_key").alias("unwanted")).checkpoint()
    by_host = bounded_broadcast(by_host, MAX_BROADCAST_HOSTS)
    names = [c for c in docs.columns if c != "lines_dropped"]
    # The row goes along as one value, so its columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{host_col}`").alias("host"), F.col(f"`{text_col}`").alias("text"))
    rows = rows.join(by_host, F.col("host").eqNullSafe(F.col("of_host")), "left")
    lines = _lines(F.col("text"))
    # The few unwanted keys that the page has are found once, then each line is compared with those alone.
    present = F.array_intersect(F.transform(lines, _key), F.col("unwanted"))
    kept = F.transform(F.array(present), lambda found: F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(found, _key(x))))[0]
    rows = rows.withColumn("kept", F.when(F.col("unwanted").isNotNull(), kept))
    rows = rows.withColumn("dropped", F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept")))
    text = F.when(F.col("dropped") > 0, F.array_join("kept", "\n")).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names], F.col("dropped").alias("lines_dropped"))
