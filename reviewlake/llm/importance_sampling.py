"""Draw the documents that read most like a target text, with chance.

A text's features are its runs of one to three words, hashed into buckets.  A
bucket's gain is the log ratio of its share in the target and in the corpus.  A
document weighs the sum of its features' gains, and a random term of known
distribution (Gumbel) turns the highest scores into a draw without replacement.

Most lines of a crawl occur many times.  Texts are therefore cut at newlines,
the features of each distinct line are computed once, and its counts are
multiplied by its occurrences.  Runs of words that span lines are added apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.config import new_run_dir
from reviewlake.llm.words import list_array, text_slices

LONGEST = 3  # words in a feature
FREQUENT = 10_000  # lines that make up at least this part of all go to all tasks: at most so many

_IN_WORD = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_FOLDED = bytes(range(256)).translate(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
_WORDS = bytes(b if b in _IN_WORD or b == ord("\n") else ord(" ") for b in _FOLDED)

LINE_SCHEMA = "key_1 long, key_2 long, n long, n_words long, buckets array<int>"


@lru_cache(maxsize=1)
def _appended() -> np.ndarray:
    """What each byte of a CRC-32 becomes when 0 to 64 zero bytes follow."""
    steps = np.zeros((65, 4, 256), np.uint32)
    steps[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    # the checksum of one byte b is the step of b, up to a constant
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    for n in range(64):
        steps[n + 1] = (steps[n] >> np.uint32(8)) ^ one[steps[n] & np.uint32(255)]
    return steps


def _join(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of joined texts from those of both parts and the second's length."""
    steps, out, rest = _appended(), left.copy(), length.copy()
    open_ = np.arange(len(out))
    while len(open_):
        step, own = np.minimum(rest[open_], 64), out[open_]
        out[open_] = (steps[step, 0, own & np.uint32(255)] ^ steps[step, 1, own >> np.uint32(8) & np.uint32(255)]
                      ^ steps[step, 2, own >> np.uint32(16) & np.uint32(255)] ^ steps[step, 3, own >> np.uint32(24)])
        rest[open_] -= step
        open_ = open_[rest[open_] > 0]
    return out ^ right


def text_features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, each text's range of them, and its words.

    A feature's bucket is the CRC-32 of its words, joined by a space, modulo
    ``buckets``.
    """
    words = [t.translate(_WORDS).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    total = int(counts.sum())
    own = np.fromiter(map(crc32, chain.from_iterable(words)), np.uint32, total)
    length = np.fromiter(map(len, chain.from_iterable(words)), np.int64, total)
    after_space = _join(np.full(total, crc32(b" "), np.uint32), own, length)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)  # words from here to the text's end
    found = np.zeros((total, LONGEST), np.uint32)
    found[:, 0] = run = own
    for n in range(1, LONGEST):
        run = _join(run[:-1], after_space[n:], length[n:] + 1)
        found[:len(run), n] = run
    there = left[:, None] > np.arange(LONGEST)
    sizes = np.minimum(left, LONGEST)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    return (found[there] % np.uint32(buckets)).astype(np.int32), bounds, counts


def spanning_features(text: bytes) -> list[bytes]:
    """The runs of two or three words of a text that no single line holds."""
    found, before = [], []
    for line in text.translate(_WORDS).split(b"\n"):
        first = line.split(None, 2)
        if not first:
            continue
        if before:
            found.append(before[-1] + b" " + first[0])
            if len(before) == 2:
                found.append(b" ".join([*before, first[0]]))
            if len(first) > 1:
                found.append(b" ".join([before[-1], *first[:2]]))
        last = first if len(first) < 3 else line.rsplit(None, 2)[-2:]
        before = [*before, *last][-2:]
    return found


def _text_lines(docs: DataFrame) -> DataFrame:
    """Every line with its document and a 128-bit key of its text."""
    line = F.col("line")
    return docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", "line", F.xxhash64(line).alias("key_1"), F.xxhash64(F.lit("line"), line).alias("key_2"))


def line_features(docs: DataFrame, buckets: int) -> DataFrame:
    """Each distinct line's key, occurrences, words and feature buckets."""
    lines = _text_lines(docs).groupBy("key_1", "key_2", "line").agg(F.count("*").alias("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("line")):
                own, bounds, counts = text_features(texts.cast(pa.large_binary()).to_pylist(), buckets)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("key_1", "key_2", "n")), pa.array(counts), list_array(own, bounds, pa.int32())],
                    names=["key_1", "key_2", "n", "n_words", "buckets"])

    return lines.mapInArrow(run, LINE_SCHEMA)


def span_features(docs: DataFrame, buckets: int) -> DataFrame:
    """Buckets of the features of every document that span its lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                own = [[crc32(x) % buckets for x in spanning_features(t)]
                       for t in texts.cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(own, pa.list_(pa.int32()))],
                    names=["doc_id", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, buckets array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of an Arrow list column, and each row's range of them."""
    bounds = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
    return values, bounds - bounds[0]


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in rows of ``n`` and ``buckets``.

    Every task adds up its rows first and sends one number for each bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            values, bounds = _flat(batch.column("buckets"))
            times = np.repeat(batch.column("n").to_numpy(), np.diff(bounds))
            np.add.at(total, values, times)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("n", "buckets").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():  # of fixed size
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in both, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by their number and the sum of their gains."""
    kept = [c for c in features.columns if c != "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = _flat(batch.column("buckets"))
            sums = np.concatenate([[0], np.cumsum(gains[values])])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(bounds).astype(np.int64)), pa.array(np.diff(sums[bounds]))],
                names=[*kept, "n_features", "weight"])

    schema = features.drop("buckets").withColumns({c: F.lit(0).cast("long") for c in ("n_features", "weight")}).schema
    return features.mapInArrow(run, schema)


def document_weights(docs: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    spark = docs.sparkSession
    root = new_run_dir(spark, "line-features")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    lines = stored(line_features(docs, buckets), "lines")
    spans = stored(span_features(docs, buckets), "spans")
    whole = target.select(F.lit(0).cast("long").alias("doc_id"), "text")
    gains = bucket_gains(
        bucket_counts(lines.select("n", "buckets").unionAll(spans.select(F.lit(1).cast("long"), "buckets")), buckets),
        bucket_counts(line_features(whole, buckets).select("n", "buckets").unionAll(
            span_features(whole, buckets).select(F.lit(1).cast("long"), "buckets")), buckets))

    weights = stored(_weighed(lines, gains), "line-weights")
    keys, values = ["key_1", "key_2"], ["n_words", "n_features", "weight"]
    total = weights.agg(F.sum("n")).first()[0] or 0
    frequent = weights.where(F.col("n") * FREQUENT >= total).select(*keys, *[F.col(c).alias(f"frequent_{c}") for c in values])
    # An occurrence of a frequent line needs no second lookup; its document's
    # hash stands in for the key, so such occurrences don't meet in one task.
    known = F.col("frequent_weight").isNotNull()
    occurrences = _text_lines(docs).select("doc_id", *keys).join(F.broadcast(frequent), keys, "left").withColumns(
        {k: F.when(known, F.xxhash64("doc_id", F.lit(k))).otherwise(F.col(k)) for k in keys})
    rare = weights.where(F.col("n") * FREQUENT < total).select(*keys, *values)
    by_line = occurrences.join(rare, keys, "left").select(
        "doc_id", *[F.coalesce(f"frequent_{c}", c).alias(c) for c in values])
    by_span = _weighed(spans, gains).select("doc_id", F.lit(0).cast("long").alias("n_words"), "n_features", "weight")
    return by_line.unionAll(by_span).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in values])


def ranked(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 in ``order``, by way of a table at ``path``.

    The rows are sorted in ranges; each row's rank is its place in its range
    plus the rows of the ranges before.
    """
    spark: SparkSession = rows.sparkSession
    placed = rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    in_range = placed.groupBy(F.shiftright("place", 33).alias("range")).count()  # one row per range
    before = in_range.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    return placed.join(F.broadcast(before), F.shiftright("place", 33) == F.col("range")).select(
        *rows.columns, (F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of ``docs`` (``doc_id``, ``text``) by likeness to ``target`` (``text``).

    Returns one row per document id: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which numbers the drawn documents from the highest
    score and is null for the others.  Documents with fewer than
    ``least_words`` words are never drawn; equal scores go by the smaller id.
    The draw depends on ``seed`` and the ids, not on the order of the rows.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  Null and empty texts have no features and weigh 0.  Rows that
    repeat an id are one document with the features of all its rows.  Rows
    without an id are left out, and other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "resampled")
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    target = target.select(F.coalesce("text", F.lit("")).alias("text"))
    weights = document_weights(docs, target, buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    scored = weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("long"))
    scored.write.parquet(f"{root}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{root}/scored")

    able = scored.where(F.col("n_words") >= least_words).select("doc_id", "score")
    size = able.count() * percent // 100
    drawn = ranked(able, [F.col("score").desc(), F.col("doc_id")], f"{root}/ranked").where(F.col("rank") <= size)
    return scored.join(drawn.select("doc_id", F.col("rank").cast("long").alias("rank")), "doc_id", "left").select(
        "doc_id", "n_features", "weight", "score", "rank")
