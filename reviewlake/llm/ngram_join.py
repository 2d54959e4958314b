"""Join documents whose sets of word n-grams are similar, with adaptive prefixes.

The n-grams of a document are ordered from rare to common.  Two similar
documents share at least ``m`` of their first few n-grams, whatever ``m`` is, if
these prefixes are ``m - 1`` longer than for one match.  Each document picks its
own ``m``: a longer prefix costs more postings, but leaves fewer chance meetings
to verify.  A pair is verified only when it shares as many prefix n-grams as the
lengths of both prefixes ask for.

Equal sets are joined first and one document stands for all.  Then each document
is compared with the most central one that it meets, which links most of a large
group of near copies.  Only documents that are still apart meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.graphs import connected_components
from reviewlake.llm.steps import Steps
from reviewlake.llm.words import distinct_sorted, list_array, mix, shingle_hashes, text_slices, word_hashes

COUNT_BITS = 20  # occurrences are counted in 2 ** COUNT_BITS buckets of n-grams
CHUNK = 1 << 10  # of these counts travel together
MATCHES = (1, 2, 3, 4, 6, 8, 12, 16)  # a document asks for one of these numbers of shared n-grams
VERIFY_COST = 8  # of a chance meeting, in postings read
BLOCK = 4096  # documents of one posting list that meet in one task
BROADCAST_ROWS = 1_000_000  # ids go to all tasks up to here; more are joined by a shuffle

PREFIX_SCHEMA = "doc_id long, n long, hash_1 long, hash_2 long, prefix array<long>"


def common_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each bucket are, from 0 to 255, eight steps to a doubling.

    Buckets share their counts, so what a bucket holds by chance is taken off.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                own, _ = distinct_sorted(*shingle_hashes(*word_hashes(texts), size))
                total += np.bincount((own >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        chunks = total.reshape(-1, CHUNK)
        some = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array([chunks[i].astype("<u4").tobytes() for i in some], pa.binary())],
            names=["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), "<u4")
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counts = np.zeros((1 << COUNT_BITS) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    by_chunk = docs.select("text").mapInArrow(run, "chunk int, counts binary").groupBy("chunk")
    for row in by_chunk.applyInArrow(add, "chunk int, counts binary").collect():  # of fixed size
        counts[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    usual = 2 * np.median(counts)
    return np.minimum(8 * np.log2(np.maximum(counts - usual, 1)), 255).astype(np.uint8)


def least_shared(n: np.ndarray | Column, percent: int):
    """How many of its ``n`` n-grams a document shares with a similar one at least."""
    if isinstance(n, Column):
        return F.ceil(n * percent / F.lit(100))
    return -(-n * percent // 100)


def prefixes(docs: DataFrame, levels: np.ndarray, percent: int, size: int) -> DataFrame:
    """Every document's size, set hash and prefix.

    Two 64-bit hashes of the set tell equal sets.  Texts without words have no prefix.
    """
    cost = 2.0 ** (np.arange(256) / 8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                own, bounds = distinct_sorted(*shingle_hashes(*word_hashes(texts), size))
                n, first = np.diff(bounds), bounds[:-1]
                some = np.flatnonzero(n)
                sums = np.zeros((2, len(n)), np.uint64)
                if len(some):
                    for i, salt in enumerate((0x5BD1E995, 0xC2B2AE3D27D4EB4F)):
                        sums[i, some] = np.add.reduceat(mix(own ^ np.uint64(salt)), first[some])
                text = np.repeat(np.arange(len(n)), n)
                level = levels[own >> np.uint64(64 - COUNT_BITS)]
                order = np.argsort(text << 8 | level, kind="stable")  # ties stay in order of the hash
                own, spent = own[order], np.concatenate([[0], np.cumsum(cost[level[order]])])

                least = least_shared(n, percent)
                taken, lowest = np.zeros(len(n), np.int64), np.full(len(n), np.inf)
                for m in MATCHES:
                    take = np.where(least >= m, n - least + m, 0)
                    price = (spent[first + take] - spent[first]) * (1 + VERIFY_COST / m)
                    better = (least >= m) & (price < lowest)
                    taken[better], lowest[better] = take[better], price[better]
                inside = np.arange(len(own)) - first[text] < taken[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums),
                     list_array(own[inside].view(np.int64), np.concatenate([[0], np.cumsum(taken)]), pa.int64())],
                    names=["doc_id", "n", "hash_1", "hash_2", "prefix"])

    return docs.mapInArrow(run, PREFIX_SCHEMA)


def similar_texts(pairs: DataFrame, percent: int, size: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b`` and their texts ``x``, ``y``) whose whole sets are similar."""
    def sets(texts: pa.Array) -> list[np.ndarray]:
        own, bounds = distinct_sorted(*shingle_hashes(*word_hashes(texts), size))
        return np.split(own, bounds[1:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("x")):
                ((_, others),) = text_slices(batch.column("y").slice(start, len(texts)), 1 << 62)  # of about the same size
                similar = [len(np.intersect1d(x, y, assume_unique=True)) * (100 + percent) >= (len(x) + len(y)) * percent
                           for x, y in zip(sets(texts), sets(others), strict=True)]
                yield batch.select(["a", "b"]).slice(start, len(texts)).filter(pa.array(similar, pa.bool_()))

    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def join_similar(docs: DataFrame, percent: int = 80, size: int = 4) -> DataFrame:
    """The group of every document of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when at least ``percent`` of the n-grams that
    either has are in both.  An n-gram is ``size`` words in a row; a text with
    fewer words is one n-gram.  Words are runs of characters other than ASCII
    white space, with A-Z lower-cased.  Returns one row per document id:
    ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest id that it reaches over any number of links.

    Null texts and texts without words have no n-grams and are linked with
    nothing.  Rows that repeat an id are one document: it has the links of all
    its rows and the size of the largest set.  Rows without an id are left out,
    and other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "ngram-join")
    stored = steps.store
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(prefixes(docs, common_levels(docs, size), percent, size), "prefixes")
    key = ["n", "hash_1", "hash_2"]
    firsts = stored(found.where("n > 0").groupBy(key).agg(F.min(F.struct("doc_id", "prefix")).alias("first"))
                    .select(*key, "first.*"), "firsts")

    placed = found.select("doc_id", *key).join(firsts.select(*key, F.col("doc_id").alias("first")), key, "left").select(
        "doc_id", "n", F.coalesce("first", "doc_id").alias("first"))
    placed = stored(placed.groupBy("doc_id").agg(F.max("n").alias("n_shingles"), F.min("first").alias("first"),
                                                 F.max("first").alias("other")), "placed")
    steps.drop("prefixes")
    repeated = placed.where("first < other").select(F.col("first").alias("a"), F.col("other").alias("b"))
    components = connected_components(_links(docs, firsts, steps, percent, size).unionAll(repeated))
    steps.keep("placed")
    return placed.join(components, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def _links(docs: DataFrame, firsts: DataFrame, steps: Steps, percent: int, size: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same documents as all links would."""
    stored = steps.store
    both = 100 + percent

    # An n-gram that stands in one prefix only can't be shared if it comes
    # before a shared one.  So `shared` counts the n-grams that a document can
    # share up to this place, and `left` those after it.
    postings = firsts.select("doc_id", "n", "hash_1", (F.col("n") - F.size("prefix")).alias("rest"), F.posexplode("prefix").alias("at", "ngram"))
    lists = postings.groupBy("ngram").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    own = Window.partitionBy("doc_id", "n", "hash_1")
    met = postings.join(lists, "ngram").select(
        "*", F.row_number().over(own.orderBy("at")).alias("shared"), (F.col("n") - F.col("at") - 1).alias("left"),
        F.sum("n_docs").over(own).alias("central"))
    met = stored(met.where(F.col("shared") + F.col("left") >= least_shared(F.col("n"), percent)).drop("at"), "met")
    steps.drop("firsts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose whole sets are similar."""
        pairs = stored(pairs, name)
        ends = pairs.select("b").distinct()
        if pairs.count() <= BROADCAST_ROWS:
            pairs, ends = F.broadcast(pairs), F.broadcast(ends)
        # texts travel, as they take less room than the hashes of their n-grams
        sides = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("x")).join(pairs, "a").join(
            docs.select(F.col("doc_id").alias("b"), F.col("text").alias("y")).join(ends, "b", "left_semi"), "b")
        return stored(similar_texts(sides, percent, size), f"{name}-links")

    def near_in_size(n: Column, m: Column) -> Column:
        return F.least(n, m) * 100 >= F.greatest(n, m) * percent

    # Long lists are split into blocks, told by the document's hash.
    blocks = F.ceil(F.col("n_docs") / F.lit(BLOCK)).cast("int")
    block = F.pmod(F.hash("doc_id"), blocks)
    every_block = F.explode(F.sequence(F.lit(0), blocks - 1))

    # step 1: the central document that each document meets most often
    centres = met.groupBy("ngram").agg(
        F.max(F.struct("central", (-F.col("doc_id")).alias("minus_id"), F.col("n").alias("m"))).alias("c"), F.max("n_docs").alias("n_docs"))
    centres = centres.select("ngram", (-F.col("c.minus_id")).alias("b"), F.col("c.m").alias("m"), every_block.alias("block"))
    stars = (met.select("ngram", "n", F.col("doc_id").alias("a"), block.alias("block")).join(centres, ["ngram", "block"])
             .where("a <> b").where(near_in_size(F.col("n"), F.col("m"))).groupBy("a", "b").agg(F.count("*").alias("times"))
             .groupBy("a").agg(F.max(F.struct("times", "b")).alias("most")).select("a", "most.b"))
    links = confirmed(stars, "stars")

    # step 2: documents still apart
    open_ = stored(met.drop("central").join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "ngram", "n_docs", "doc_id", "n", "hash_1", "rest", "shared", "left", F.coalesce("component", "doc_id").alias("component")), "open")
    steps.drop("met")
    mixed = open_.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    in_order = own.orderBy("shared")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mark = F.shiftright(F.shiftleft("ngram", 48), 48).cast("short")
    open_ = open_.join(mixed.select("ngram"), "ngram", "left_semi").select(
        "*", F.collect_list("ngram").over(whole).alias("met"), F.collect_list(mark).over(whole).alias("marks"),
        F.row_number().over(in_order).alias("nth")).where(F.col("left") + 1 >= least_shared(F.col("n"), percent))
    later = F.size("met") - F.col("nth")
    open_ = open_.select("*", later.alias("later"), F.slice("met", 1, F.col("nth") - 1).alias("before"),
                         F.array_distinct(F.slice("marks", F.col("nth") + 1, later)).alias("after"))
    open_ = open_.withColumn("hidden", F.col("later") - F.size("after")).drop("met", "marks")

    # Both sides of the join are the same rows, so they are shuffled once.  Two
    # blocks of a list meet in one task, and a block meets itself in another.
    sent = open_.select("*", block.alias("block"), every_block.alias("other")).select(
        "ngram", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "doc_id", "n", "rest", "left", "later", "component", "before", "after", "hidden")
    a, b = (sent.select("ngram", "i", "j", *[F.col(c).alias(f"{c}_{side}") for c in sent.columns[3:]]) for side in "ab")

    # A pair is met at the first n-gram that it shares, so nothing before it is
    # shared.  What two documents share outside their prefixes is in the rest of
    # the one whose prefix ends first; the other shared n-grams have to be met.
    # Those are told by 16 bits each, which can only add to what seems shared if
    # the ones hidden behind an equal mark count, too.
    common = F.size(F.array_intersect("after_a", "after_b")) + F.least("hidden_a", "hidden_b") + 1

    def enough(shared: Column) -> Column:
        return shared * both >= (F.col("n_a") + F.col("n_b")) * percent

    rest = F.greatest("rest_a", "rest_b")
    pairs = (a.join(b, ["ngram", "i", "j"]).where("component_a < component_b AND (i = j OR block_a <> block_b)")
             .where(near_in_size(F.col("n_a"), F.col("n_b")))
             .where(enough(F.least("left_a", "left_b") + 1) & enough(F.least("later_a", "later_b") + 1 + rest))
             .where(F.when(~F.arrays_overlap("before_a", "before_b"), enough(common + rest)).otherwise(False))
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))).distinct()
    return links.unionAll(confirmed(pairs, "apart"))
