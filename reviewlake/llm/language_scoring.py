"""Score documents by how much more they read like a target corpus.

Two bigram models share one list of words and bigrams: one counts the documents
marked as target, the other all others.  A document's score is the difference of
its cross-entropies under the two, in bits a token.

Every word and bigram that occurs ``LEAST_COUNT`` times is kept, however large
the corpus is, so the models are tables and no task ever holds one.  A bigram's
loss is a sum of what its first word, its second word and the pair add,

    -log2(rest(first)) - log2(p(second)) - log2(1 + pair's share / estimate without it),

so a document's loss is a join of its counted words and bigrams to one table.
Most pairs of words are rare.  A bitmap of hashes, which lets all frequent ones and
some others pass, keeps the rest from being sent; the most frequent words and
bigrams are looked up where the documents are.  Neither changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.steps import Steps
from reviewlake.llm.words import mix, text_slices, word_hashes

LEAST_COUNT = 5  # rarer words count as one unknown word, rarer bigrams by their words
PRIOR = 500.0  # weight of the single-word estimate, in tokens
FILTER_BITS = 27  # first bits of a hash; the bitmap takes 16 MB at any size
BLOCK_BITS = 12  # of these tell the part of the bitmap, and the next 24 bits tell hashes apart in it
HEAD = 1_000_000  # words and bigrams of at least this fraction of all words are looked up in place
UNIT = 1 << 20  # of a bit; losses are summed as integers, so a sum doesn't depend on its order

ANY, START = 0, 1  # in place of a word's hash: any word, and a text's start
MODELS = ("target", "background")


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before.view(np.uint64)) + word.view(np.uint64))


def bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of each word and the one before it, and each text's range."""
    hashes, bounds = word_hashes(texts)
    word = hashes.view(np.int64)
    before = np.concatenate([[START], word[:-1]])[:len(word)]
    before[bounds[:-1][np.diff(bounds) > 0]] = START
    return before, word, bounds


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each hash may be that of a frequent word or bigram."""
    at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def frequent(docs: DataFrame, least_count: int) -> np.ndarray:
    """A bitmap of the hashes of all words and bigrams with ``least_count``.

    Nearly all bigrams are rare, so this counts much more than is kept.  Hashes
    travel as three bytes each, together with the others of their block.
    """
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, several in text_slices(batch.column("text"), 4 << 20):
                keys = [np.zeros(0, np.uint64)]
                for _, texts in text_slices(several):
                    before, word, _ = bigrams(texts)
                    keys += [_pair_hashes(before, word), _pair_hashes(np.full(len(word), ANY), word)]
                found, n = np.unique(np.concatenate(keys) >> np.uint64(40 - BLOCK_BITS), return_counts=True)
                found = np.repeat(found, np.minimum(n, least_count))
                blocks, first = np.unique(found >> np.uint64(24), return_index=True)
                short = found.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
                ends = np.append(first, len(found)).astype(np.int32) * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks.astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends), pa.py_buffer(short)])],
                    names=["block", "hashes"])

    def often(table: pa.Table) -> pa.Table:
        short = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, 3)
        found, n = np.unique(np.pad(short, ((0, 0), (0, 1))).view("<u4").ravel(), return_counts=True)
        bits = np.zeros(1 << FILTER_BITS - BLOCK_BITS, np.uint8)
        bits[found[n >= least_count] >> (24 + BLOCK_BITS - FILTER_BITS)] = 1
        return pa.table({"block": table.column("block")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    blocks = docs.select("text").mapInArrow(seen, "block int, hashes binary").groupBy("block").applyInArrow(often, "block int, bits binary")
    out = np.zeros((1 << BLOCK_BITS, 1 << FILTER_BITS - BLOCK_BITS - 3), np.uint8)
    steps = Steps(docs.sparkSession, "frequent")
    for block, bits in steps.store(blocks, "blocks").collect():  # 4 kB each
        out[block] = np.frombuffer(bits, np.uint8)
    steps.drop("blocks")
    return out.ravel()


def count_bigrams(docs: DataFrame, least_count: int, bitmap: Broadcast) -> DataFrame:
    """Counts of all frequent bigrams (``before``, ``word``) in both models.

    ``ANY`` stands for any word, so there are also counts of each word, of each
    word as the first of two, and of all words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                wanted = np.array(batch.column("target").slice(start, len(texts)).to_pylist(), bool)
                before, word, bounds = bigrams(texts)
                own, anything = np.repeat(wanted, np.diff(bounds)), np.full(len(word), ANY)
                pair = passes(bitmap.value, _pair_hashes(before, word))
                single = passes(bitmap.value, _pair_hashes(anything, word))
                first = (before == START) | passes(bitmap.value, _pair_hashes(anything, before))
                before, word, own = (np.concatenate(c) for c in (
                    [before[pair], before[first], anything[single], anything],
                    [word[pair], anything[first], word[single], anything], [own[pair], own[first], own[single], own]))
                _, at, which, n = np.unique(_pair_hashes(before, word), return_index=True, return_inverse=True, return_counts=True)
                target = np.bincount(which, own, len(at)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (before[at], word[at], target, n - target)],
                                                 names=["before", "word", *MODELS])

    counted = (docs.mapInArrow(run, "before long, word long, target long, background long")
               .groupBy("before", "word").agg(*(F.sum(m).alias(m) for m in MODELS))
               .where((F.col("target") + F.col("background") >= least_count) | ((F.col("before") == ANY) & (F.col("word") == ANY))))
    return Steps(docs.sparkSession, "bigrams").store(counted, "counts")


def losses(counts: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]], int]:
    """What each word and bigram adds to a loss, and what the rest adds.

    The table has a row for each bigram (``before``, ``word``), and for each word with
    ``ANY`` before it: its number ``n`` and, for each model, what it adds itself and
    what it adds to the word after it, in ``UNIT``.  A word adds this to the loss of an
    unknown word.  For each model, the rest is the loss of an unknown word, and what
    a text's start adds to the first word.  The number of all words comes last.
    """
    single = counts.where((F.col("before") == ANY) & (F.col("word") != ANY)).drop("before")
    first = counts.where((F.col("before") != ANY) & (F.col("word") == ANY)).drop("word")
    pairs = counts.where((F.col("before") != ANY) & (F.col("word") != ANY))
    total = counts.where((F.col("before") == ANY) & (F.col("word") == ANY)).select(*MODELS).first()
    known = single.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MODELS)).first()

    def bits(share):
        return F.round(-F.log2(share) * UNIT).cast("long")

    sizes = {m: (total[m] if total else 0) + known["n"] + 1.0 for m in MODELS}
    unknown = {m: ((total[m] if total else 0) - known[m] + 1.0) / sizes[m] for m in MODELS}
    single = single.select("word", (F.col("target") + F.col("background")).alias("n"), *(((F.col(m) + 1.0) / sizes[m]).alias(f"{m}_share") for m in MODELS))
    # a first word's tokens in rare bigrams go to the single-word estimate
    kept = pairs.groupBy("before").agg(*(F.sum(m).alias(f"{m}_kept") for m in MODELS))
    first = first.join(kept, "before", "left").select("before", *(
        column for m in MODELS for rest in [F.col(m) - F.coalesce(f"{m}_kept", F.lit(0)) + PRIOR]
        for column in (rest.alias(f"{m}_rest"), bits(rest / (F.col(m) + PRIOR)).alias(f"{m}_after"))))
    start = first.where(F.col("before") == START).first()
    words = single.join(first.withColumnRenamed("before", "word"), "word", "left").select(
        F.lit(ANY).cast("long").alias("before"), "word", "n",
        *(bits(F.col(f"{m}_share") / unknown[m]).alias(m) for m in MODELS),
        *(F.coalesce(f"{m}_after", F.lit(0)).alias(f"{m}_after") for m in MODELS))
    both = pairs.join(first, "before").join(single.drop("n"), "word").select(
        "before", "word", (F.col("target") + F.col("background")).alias("n"),
        *(bits(1 + F.col(m) / (F.col(f"{m}_rest") * F.col(f"{m}_share"))).alias(m) for m in MODELS),
        *(F.lit(0).cast("long").alias(f"{m}_after") for m in MODELS))
    rest = {m: (float(-np.log2(unknown[m])), start[f"{m}_after"] / UNIT if start else 0.0) for m in MODELS}
    table = Steps(counts.sparkSession, "losses").store(words.unionAll(both), "losses")
    return table, rest, (total[0] + total[1]) if total else 0


class Head:
    """Losses of the most frequent words and bigrams, by hash."""

    def __init__(self, rows: pa.Table):
        before, word, *values = (rows.column(c).to_numpy() for c in ("before", "word", *MODELS, *(f"{m}_after" for m in MODELS)))
        keys = _pair_hashes(before, word)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.stack(values, axis=1)[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are here, and their places."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


def counted_documents(docs: DataFrame, bitmap: Broadcast, head: Broadcast) -> DataFrame:
    """The distinct words and bigrams of each document, with their numbers.

    ``n`` counts a word or bigram, ``n_before`` a word that another one follows.
    One more row for each document has its ``doc_id``, ``n_tokens`` and the sums of
    what is in ``head``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                rows, ids = (batch.column(c).slice(start, len(texts)) for c in ("row", "doc_id"))
                before, word, bounds = bigrams(texts)
                text, size = np.repeat(np.arange(len(texts)), np.diff(bounds)), len(word)
                inner = before != START
                follows = np.ones(size, bool)
                follows[bounds[1:][np.diff(bounds) > 0] - 1] = False
                text = np.concatenate([text, text[inner], text[~inner]])
                before = np.concatenate([np.full(size, ANY), before[inner], before[~inner]])
                word = np.concatenate([word, word[inner], word[~inner]])
                follows = np.concatenate([follows, np.zeros(size, bool)])
                keys = _pair_hashes(before, word)
                here, at = head.value.find(keys)
                values = head.value.values[at[here]]
                values = values[:, :2] + values[:, 2:] * follows[here][:, None]
                sums = np.zeros((len(texts), 2), np.int64)
                np.add.at(sums, text[here], values)
                left = np.flatnonzero(~here & passes(bitmap.value, keys))
                _, at, which, n = np.unique(mix(keys[left] + text[left].astype(np.uint64)),
                                            return_index=True, return_inverse=True, return_counts=True)
                n_before = np.bincount(which, follows[left], len(at)).astype(np.int64)
                at = left[at]
                none = pa.nulls(len(at), pa.int64())
                names = ["row", "before", "word", "n", "n_before", "doc_id", "n_tokens", "target_head", "background_head"]
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(text[at])), *(pa.array(c, pa.int64()) for c in (before[at], word[at], n, n_before)),
                     none, none, none, none], names=names)
                # the row's own number as key spreads these rows over all tasks
                nothing = pa.array(np.zeros(len(texts), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [rows, rows, nothing, nothing, nothing, ids, pa.array(np.diff(bounds), pa.int64()),
                     *(pa.array(c) for c in sums.T)], names=names)

    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "row long, before long, word long, n long, n_before long, doc_id long, n_tokens long, "
             "target_head long, background_head long")
    return found.withColumn("key", F.xxhash64("before", "word")).drop("before", "word")


def score(docs: DataFrame, target: str = "target", least_count: int = LEAST_COUNT) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text`` and the boolean
    column ``target``).

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and
    their difference ``score``; below zero, a document reads like the target.
    A null ``target`` counts as background.  A null or empty text has no tokens
    and null losses.  Repeated rows are counted and scored each; without target
    rows both models know single words only from the prior.  Other columns are
    ignored.
    """
    marked = docs.select("text", F.coalesce(F.col(target), F.lit(False)).alias("target"))
    spark = docs.sparkSession
    bitmap = spark.sparkContext.broadcast(frequent(marked, least_count))
    table, rest, n_words = losses(count_bigrams(marked, least_count, bitmap))
    often = F.col("n") * HEAD >= n_words  # at most HEAD words and HEAD bigrams
    head = spark.sparkContext.broadcast(Head(table.where(often).toArrow()))
    table = table.where(~often).withColumn("key", F.xxhash64("before", "word")).drop("before", "word", "n")
    sums = (counted_documents(docs, bitmap, head).join(table, "key", "left").where("n_tokens IS NOT NULL OR target IS NOT NULL")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *(
                (F.coalesce(F.sum(F.col("n") * F.col(m) + F.col("n_before") * F.col(f"{m}_after")), F.lit(0))
                 + F.max(f"{m}_head")).alias(m) for m in MODELS)))
    means = [F.when(F.col("n_tokens") > 0, (F.col(m) / UNIT + F.col("n_tokens") * rest[m][0] + rest[m][1]) / F.col("n_tokens"))
             .alias(f"{m}_loss") for m in MODELS]
    return sums.select("doc_id", "n_tokens", *means).withColumn("score", F.col("target_loss") - F.col("background_loss"))
