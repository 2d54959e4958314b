"""Remove lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join.  A line is the set of its word shingles.  Two sets
of at least the wanted Jaccard similarity share one of their rarest shingles, so
each line is posted under its rarest few (its prefix) and meets only lines
posted there.  Lengths and the shared shingle's places rule out most of these,
and the rest are compared as wholes.

Rarity comes from a table of shingle counts by hash, of fixed size, over all
documents.  All steps are DataFrame functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.steps import Steps

COUNT_BITS = 16  # the table has 2 ** COUNT_BITS counts
HASH_BITS = 63 - COUNT_BITS  # of a shingle's hash that follow its rarity
BROADCAST_ROWS = 500_000  # a table of a few numbers a row goes to all tasks up to here

_SPACE = r"[ \t\n\x0B\f\r]+"
_WORD = r"[^ \t\n\x0B\f\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def shingles(line: Column, size: int) -> Column:
    """Hashes of the distinct runs of ``size`` words, or of all words if fewer."""
    words = F.transform(F.array_remove(F.split(F.lower(line), _SPACE), ""), lambda w: F.xxhash64(w))
    return F.array_distinct(let(words, lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)])),
        1, F.greatest(F.size(w) - (size - 1), F.lit(1)))))


def text_lines(texts: DataFrame, size: int, places: DataFrame | None = None) -> DataFrame:
    """Every line with words: ``doc_id``, ``line_no`` and ``shingles``.

    With ``places``, only lines whose ``doc_id`` and ``line_no`` are there.
    """
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    if places is not None:  # before any line is hashed
        lines = lines.join(places, ["doc_id", "line_no"], "left_semi")
    return lines.where(F.col("line").rlike(_WORD)).select("doc_id", "line_no", shingles(F.col("line"), size).alias("shingles"))


def _bucket(shingle: Column) -> Column:
    return F.shiftrightunsigned(shingle, 64 - COUNT_BITS).cast("int")


def rarity_ranks(lines: DataFrame) -> Column:
    """An array literal: how common the shingles of each hash bucket are among the others."""
    # the outer form, since the other adds a filter that computes the shingles again
    counts = lines.select(F.explode_outer("shingles").alias("s")).groupBy(_bucket(F.col("s")).alias("bucket")).count()
    ranks = [0] * (1 << COUNT_BITS)
    for rank, (_, bucket) in enumerate(sorted((r["count"], r["bucket"]) for r in counts.collect())):  # of fixed size
        ranks[bucket] = rank
    return F.from_json(F.lit(json.dumps(ranks)), "array<bigint>")


def by_rarity(shingles: Column, ranks: Column) -> Column:
    """The shingles as numbers in order from rare to common."""
    low = F.lit((1 << HASH_BITS) - 1)
    return F.sort_array(F.transform(
        shingles, lambda s: F.shiftleft(F.get(ranks, _bucket(s)), HASH_BITS) + s.bitwiseAND(low)))


def _sized(df: DataFrame, size: Column | None = None) -> DataFrame:
    """``df``, written already, marked to go to all tasks if it is small.

    ``size`` counts what a row holds where that is not a few numbers.
    """
    total = df.count() if size is None else df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def repeated_lines(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that nearly repeat an earlier one.

    Lines stand in order of ``doc_id`` and place.  A line is returned, as
    ``doc_id`` and ``line_no`` (from 0), with ``of_doc_id``, a document that has
    a similar line before it.  Similar means that the shared part of their
    shingle sets is at least ``percent`` of the union; a line with fewer words
    than a shingle is one shingle.  Lines without words, null texts and rows
    without an id take no part.  Rows that repeat an id and a text are one
    document.
    """
    return _repeated(docs, percent, shingle_words, Steps(docs.sparkSession, "lines"))


def _repeated(docs: DataFrame, percent: int, shingle_words: int, steps: Steps) -> DataFrame:
    stored = steps.store
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    lines = text_lines(texts, shingle_words)
    ordered = lines.select("doc_id", "line_no", by_rarity(F.col("shingles"), rarity_ranks(lines)).alias("shingles"))

    # a line's prefix: all but its most common ceil(percent * n) - 1 shingles
    n = F.size("shingles")
    prefix = F.slice("shingles", 1, n - F.ceil(n * percent / F.lit(100)).cast("int") + 1)
    ordered = stored(ordered.select("doc_id", "line_no", n.alias("n"), F.xxhash64("shingles").alias("whole"),
                                    prefix.alias("prefix")), "lines")

    # Of equal lines only the earliest goes on.  They are counted before they
    # move, so a line that stands in very many documents is no burden.
    several = _sized(stored(ordered.groupBy("whole").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("lines"))
                            .where("lines > 1").drop("lines"), "several"))
    earliest = _sized(stored(ordered.join(several, ["whole", "doc_id"]).groupBy("whole", "doc_id").agg(F.min("line_no").alias("line_no"))
                             .select("whole", F.struct("doc_id", "line_no").alias("of")), "earliest"))
    place = F.struct("doc_id", "line_no")
    known = ordered.join(earliest, "whole", "left").withColumn("place", place)
    equal = stored(known.where("place <> of").select("place", "of"), "equal")
    postings = known.where("of IS NULL OR place = of").select(
        "doc_id", "line_no", "n", F.posexplode("prefix").alias("at", "shingle"))

    # only shingles posted by several lines lead anywhere
    in_order = Window.partitionBy("shingle").orderBy("doc_id", "line_no")
    met = stored(postings.select(
        place.alias("place"), "n", "at", "shingle", F.lead("n").over(in_order).alias("following"),
        F.first(F.struct(place.alias("place"), "n", "at")).over(in_order).alias("first"))
        .where("following IS NOT NULL OR place <> first.place").drop("following"), "met")
    steps.drop("lines", "several", "earliest")

    # Two lines share at most the shingle where they meet and what follows it,
    # in either; similar ones share at least `percent / (100 + percent)` of both.
    def may_match(n_a, at_a, n_b, at_b) -> Column:
        most = F.least(n_a - at_a, n_b - at_b)
        return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (most * (100 + percent) >= (n_a + n_b) * percent)

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """Pairs of places, the later line first, whose whole sets are similar."""
        places = stored(pairs.select(F.explode(F.array("place", "of")).alias("place")).distinct(), f"{name}-places")
        wanted = _sized(stored(places.select("place.doc_id").distinct(), f"{name}-docs"))
        sets = text_lines(texts.join(wanted, "doc_id", "left_semi"), shingle_words, _sized(places).select("place.*")).select(
            place.alias("place"), "shingles")
        sets = stored(sets.groupBy("place").agg(F.max("shingles").alias("shingles")), f"{name}-sets")
        both = (pairs.join(sets, "place").withColumnRenamed("shingles", "a")
                .join(sets.select(F.col("place").alias("of"), F.col("shingles").alias("b")), "of"))
        common = F.size(F.array_intersect("a", "b"))
        return both.where(common * (100 + percent) >= (F.size("a") + F.size("b")) * percent).select("place", "of")

    # step 1: each line meets the first line of its lists
    near = met.where("place > first.place").where(may_match(
        F.col("n"), F.col("at"), F.col("first.n"), F.col("first.at"))).select("place", F.col("first.place").alias("of")).distinct()
    near = stored(confirmed(stored(near, "near"), "near"), "near-confirmed")
    steps.drop("near", "near-places", "near-docs", "near-sets")

    # step 2: lines without a match so far meet all earlier ones
    open_lines = met.join(near.select("place").distinct(), "place", "left_anti").where("place > first.place")
    earlier = met.select("shingle", F.struct("place", "n", "at").alias("o"))
    later = (open_lines.select("shingle", "place", "n", "at").join(earlier, "shingle")
        .where("place > o.place").where(may_match(F.col("n"), F.col("at"), F.col("o.n"), F.col("o.at")))
        .select("place", F.col("o.place").alias("of")).distinct())
    later = stored(later, "later")
    steps.drop("met")
    later = confirmed(later, "later")
    return (equal.unionAll(near).unionAll(later).groupBy("place").agg(F.min("of.doc_id").alias("of_doc_id"))
            .select("place.doc_id", "place.line_no", "of_doc_id"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds.

    Adds ``n_lines``, the lines that each text had, and ``n_removed``.  A text
    that loses all lines becomes empty; a null text stays null, with no lines.
    Columns of ``docs`` that bear an added name are replaced.
    """
    steps = Steps(docs.sparkSession, "lines")
    repeated = _repeated(docs, percent, shingle_words, steps)
    gone = steps.store(repeated.groupBy(F.col("doc_id").alias("of_lines")).agg(F.collect_set("line_no").alias("gone")), "gone")
    steps.keep("gone")
    gone = _sized(gone, 1 + F.size("gone") / 10)  # ten line numbers take about the room of a row
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda x, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")
    return docs.select(*names).join(gone, F.col("doc_id") == F.col("of_lines"), "left").select(
        *[text if c == "text" else F.col(c) for c in names],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
