"""Groups of near-duplicate documents, from an inverted index of signatures.

A document is the set of its word shingles.  Its MinHash signature has a value
for each of some coordinates, and two documents agree in about the share of
coordinates that is their similarity.  Documents are posted under each pair of
a coordinate and its value, and pairs that agree often enough are checked on
their full sets.

Equal sets are joined first, and one of them stands for all.  Large groups of
near copies would still pair up with each other, so the search has two steps.
First each posting list links its members to its most central document.  Then
only documents that are still apart meet, and only if the shingles that each has
to itself leave room for the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.graphs import connected_components
from reviewlake.llm.steps import Steps
from reviewlake.llm.words import distinct_sorted, list_array, mix, shingle_hashes, text_slices, word_hashes

COORDINATES = 64
BROADCAST_ROWS = 1_000_000  # ids go to all tasks up to here; more are joined by a shuffle
MISSED = 1e-6  # share of pairs at the very threshold that may agree too rarely

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash long, signature array<int>"


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """In how many coordinates a pair of that similarity agrees at least."""
    p, below = percent / 100, 0.0
    for matches in range(coordinates):
        below += comb(coordinates, matches) * p ** matches * (1 - p) ** (coordinates - matches)
        if below > MISSED:
            return max(matches, 1)
    return coordinates


def _salts() -> np.ndarray:
    return np.random.default_rng(20240911).integers(1 << 16, 1 << 32, COORDINATES, dtype=np.uint32) | np.uint32(1)


def set_hashes(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each text's whole shingle set; 0 for an empty one."""
    out, some = np.zeros(len(bounds) - 1, np.uint64), np.flatnonzero(np.diff(bounds))
    if len(some):
        out[some] = np.add.reduceat(mix(own ^ np.uint64(0x5BD1E995)), bounds[:-1][some])
    return out.view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The size, a hash and the signature of every document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = _salts()
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                own, bounds = distinct_sorted(*shingle_hashes(*word_hashes(texts), shingle_words))
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)  # texts with words; the others stay apart
                at = bounds[:-1][some]
                signatures = np.zeros((len(some), COORDINATES), np.uint32)
                if len(some):
                    short = (own >> np.uint64(32)).astype(np.uint32)
                    for k, salt in enumerate(salts):
                        signatures[:, k] = np.minimum.reduceat(short * salt, at)
                counts = np.where(sizes > 0, COORDINATES, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(set_hashes(own, bounds)),
                     list_array(signatures.view(np.int32).ravel(), np.concatenate([[0], np.cumsum(counts)]), pa.int32())],
                    names=["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SKETCH_SCHEMA)


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every document's full shingle set, as an ascending array of hashes, and the set's hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                own, bounds = distinct_sorted(*shingle_hashes(*word_hashes(texts), shingle_words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), list_array(own.view(np.int64), bounds, pa.int64()),
                     pa.array(set_hashes(own, bounds))], names=["doc_id", "shingles", "set_hash"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>, set_hash long")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """The group of every document of ``docs`` (``doc_id``, ``text``).

    Documents are linked when the shared part of their shingle sets is at least
    ``percent`` of the union.  Words are runs of characters other than ASCII
    white space, with A-Z lower-cased; a text with fewer words than a shingle
    is one shingle.  Returns one row per document id: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id it is linked to, over any
    number of links) and ``kept``, true for that smallest document.

    Null texts and texts without words have no shingles and are linked with
    nothing.  Rows that repeat an id are one document, the one with the largest
    set.  Rows without an id are left out.  Other columns are ignored.
    """
    return _groups(docs, percent, shingle_words, Steps(docs.sparkSession, "near-duplicates"))


def _groups(docs: DataFrame, percent: int, shingle_words: int, steps: Steps) -> DataFrame:
    stored = steps.store
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    newest = F.max(F.struct("n_shingles", "set_hash", "signature")).alias("s")
    sketches = stored(sketch(docs, shingle_words).groupBy("doc_id").agg(newest).select("doc_id", "s.*"), "sketches")

    # One document stands for all with an equal set.  Different sets that share
    # a hash are told apart by comparing them; their documents stand for themselves.
    key = ["set_hash", "n_shingles"]
    several = sketches.where("n_shingles > 0").groupBy(key).count().where("count > 1")
    ids = stored(sketches.join(several, key, "left_semi").select("doc_id"), "copies")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    copies = shingle_sets(docs.join(ids, "doc_id", "left_semi"), shingle_words)
    mixed = stored(copies.groupBy("set_hash", F.size("shingles").cast("long").alias("n_shingles"), "shingles").agg(F.count("*"))
                   .groupBy(key).count().where("count > 1").select(*key, F.lit(True).alias("mixed")), "mixed")
    sketches = sketches.join(mixed, key, "left").withColumn(
        "apart", F.when(F.col("mixed"), F.col("doc_id")).otherwise(F.lit(0))).drop("mixed")
    key.append("apart")
    classes = sketches.where("n_shingles > 0").groupBy(key).agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    firsts = stored(classes.select(*key, "first.*"), "firsts")

    components = connected_components(_links(docs, firsts, stored, percent, shingle_words))
    steps.keep("sketches", "mixed", "firsts")
    joined = firsts.join(components, F.col("doc_id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "doc_id").alias("component_id"))
    return sketches.join(joined, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def _links(docs: DataFrame, firsts: DataFrame, stored, percent: int, shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same documents as all links would."""
    matches = least_matches(percent)

    # Values that only one document has can't match.  A document needs `matches`
    # values shared with others, and two documents that agree in so many values
    # share one of their rarest: all but the last `matches - 1`.
    value = F.col("at").cast("long") * F.lit(1 << 32) + F.col("v").cast("long")
    postings = firsts.select("doc_id", F.posexplode("signature").alias("at", "v")).select("doc_id", value.alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    own = Window.partitionBy("doc_id")
    prefixes = stored(
        postings.join(shared, "value")
        .select("*", F.count("*").over(own).alias("n_values"), F.sum("n_docs").over(own).alias("central"),
                F.row_number().over(own.orderBy("n_docs", "value")).alias("rank"))
        .where(F.col("rank") <= F.col("n_values") - (matches - 1))
        .select("doc_id", "value", "central"), "prefixes")

    searched = prefixes.select("doc_id").distinct()
    sets = stored(
        shingle_sets(docs.join(searched, "doc_id", "left_semi"), shingle_words)
        .groupBy("doc_id").agg(F.max(F.struct(F.size("shingles").alias("n"), "shingles")).alias("s"))
        .select("doc_id", "s.shingles")
        .join(firsts.select("doc_id", "n_shingles", "signature"), "doc_id"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that agree in enough coordinates and whose sets are similar."""
        a, b = (sets.select(*[F.col(c).alias(f"{c}_{s}") for c in sets.columns]) for s in "ab")
        both = (pairs.join(a, F.col("a") == F.col("doc_id_a")).join(b, F.col("b") == F.col("doc_id_b"))
                .where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
                .where(F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda x: x)) >= matches))
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return both.where(common * (100 + percent) >= (F.col("n_shingles_a") + F.col("n_shingles_b")) * percent).select("a", "b")

    # step 1: each posting list's most central document
    centre = prefixes.groupBy("value").agg(F.max(F.struct("central", (-F.col("doc_id")).alias("doc_id"))).alias("c"))
    stars = prefixes.join(centre.select("value", (-F.col("c.doc_id")).alias("b")), "value").select(
        F.col("doc_id").alias("a"), "b").where("a <> b").distinct()
    first_links = stored(confirmed(stars), "stars")

    # step 2: documents still apart.  Shingles that no other searched document
    # has (`lone`) are in the union of a pair but not in its shared part.
    lone = (sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
            .groupBy("doc_id").agg(F.count("*").alias("lone")))
    spare = 100 - percent
    open_docs = (sets.select("doc_id", "n_shingles").join(lone, "doc_id", "left").fillna(0, ["lone"])
                 .where(F.col("lone") * percent <= (F.col("n_shingles") - F.col("lone")) * spare)
                 .join(connected_components(first_links), F.col("doc_id") == F.col("node"), "left")
                 .select("doc_id", "n_shingles", "lone", F.coalesce("component", "doc_id").alias("component")))
    lists = prefixes.join(open_docs, "doc_id")
    mixed = lists.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    lists = lists.join(mixed.select("value"), "value", "left_semi").select(
        "*", F.collect_list("value").over(own).alias("met"))  # at most one value a coordinate
    lists = stored(lists.drop("central"), "apart")
    a, b = (lists.select("value", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "n_shingles", "lone", "component", "met")])
            for s in "ab")
    shared_at_most = F.least(F.col("n_shingles_a") - F.col("lone_a"), F.col("n_shingles_b") - F.col("lone_b"))
    apart = (a.join(b, "value").where("component_a < component_b")
             .where(shared_at_most * (100 + percent) >= (F.col("n_shingles_a") + F.col("n_shingles_b")) * percent)
             .where(F.array_min(F.array_intersect("met_a", "met_b")) == F.col("value"))  # each pair once
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")))
    return first_links.unionAll(confirmed(apart))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The one with the smallest ``doc_id`` stays.  Rows without an id stay, and
    so do all rows that repeat a kept id.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    dropped = steps.store(_groups(docs, percent, shingle_words, steps).where("NOT kept").select("doc_id"), "dropped")
    steps.keep("dropped")
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
