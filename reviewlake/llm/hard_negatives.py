"""Mine hard negatives: rows of another label that score nearly as high as a match.

Scores are inner products of whole-number vectors.  Every vector is cut into
segments, and of each the mean and the deviation from it are kept.  The inner
product of two segments is the product of their means, times their length, give
or take the product of their deviations.  So a few numbers bound a score from
both sides.  Rows that can't reach an anchor's range by a coarse cut are dropped,
the others are bounded by a finer cut, and only what is left is scored.

Anchors and rows meet in blocks of bounded size, each pair of blocks in a task
of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.config import new_run_dir

SEGMENTS = (4, 16)  # from coarse to fine
BLOCK_NUMBERS = 1 << 24  # components of all rows in a block
LEAST_ROWS = 1 << 12  # smaller blocks aren't worth a task
ROUNDING = 1e-5  # bounds are wider by this share of both lengths

FOUND_SCHEMA = "anchor_id long, low double, high double, vec_id long, score long"


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, scaled so that scores are
    within ``means @ means.T`` plus or minus ``deviations @ deviations.T``."""
    cuts = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    size = np.diff(cuts)
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, cuts[:-1], axis=1)
    means = np.add.reduceat(vectors.astype(np.float64), cuts[:-1], axis=1) / np.sqrt(size)
    deviations = np.sqrt(np.maximum(squares - means ** 2, 0))
    return means, np.hstack([deviations, np.sqrt(ROUNDING * squares.sum(axis=1, keepdims=True))])


def _vectors(column: pa.ChunkedArray, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, their row numbers and whole-number components."""
    column = column.combine_chunks()
    bounds = column.offsets.to_numpy()
    values = np.floor(column.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = {}
    for length in np.unique(np.diff(bounds)):
        rows = np.flatnonzero(np.diff(bounds) == length)
        out[int(length)] = rows, values[bounds[rows][:, None] + np.arange(length)]
    return out


def best_in_range(anchors: np.ndarray, rows: np.ndarray, allowed: Callable[[slice, np.ndarray], np.ndarray],
                  low: np.ndarray, high: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor, the ``most`` highest scores from ``low`` to ``high``.

    ``allowed`` tells which of some anchors may take which rows.  Of equal
    scores, the earlier row counts.  Yields anchors, rows and scores.
    """
    if not anchors.shape[1]:  # vectors without components: all scores are 0
        anchors, rows = np.zeros((len(anchors), 1)), np.zeros((len(rows), 1))
    longest = np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    exact = np.float32 if longest < 1 << 24 else np.float64
    levels = [(summary(anchors, s), summary(rows, s)) for s in SEGMENTS if s < anchors.shape[1]]
    levels = [[x.astype(exact) for pair in level for x in pair] for level in levels]
    anchors, rows = anchors.astype(exact), rows.astype(exact)
    for start in range(0, len(anchors), 256):
        some = slice(start, start + 256)
        floor, ceiling = low[some].copy(), high[some]
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for first in range(0, len(rows), 4096):
            left = np.arange(first, min(first + 4096, len(rows)))
            left = left[allowed(some, left).any(axis=0)]
            for mean_a, spread_a, mean_r, spread_r in levels:
                middle, spread = mean_a[some] @ mean_r[left].T, spread_a[some] @ spread_r[left].T
                left = left[((middle + spread >= floor[:, None]) & (middle - spread <= ceiling[:, None])).any(axis=0)]
            scores = anchors[some] @ rows[left].T
            who, what = np.nonzero((scores >= floor[:, None]) & (scores <= ceiling[:, None]) & allowed(some, left))
            if not len(who):
                continue
            found = [np.concatenate(x) for x in zip(found, (who, left[what], scores[who, what].astype(np.int64)), strict=True)]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [x[order] for x in found]
            place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            found = [x[place < most] for x in found]
            full = place[place < most] == most - 1  # from now on, only higher scores count
            floor[found[0][full]] = np.maximum(floor[found[0][full]], found[2][full] + 1)
        if len(found[0]):
            yield found[0] + start, found[1], found[2]


def _first_of_repeated(ids: np.ndarray, labels: np.ndarray, vectors: pa.ChunkedArray) -> np.ndarray:
    """Row numbers in order of the id; of a repeated id, the row with the greatest label and vector."""
    order = np.argsort(ids, kind="stable")
    again = np.flatnonzero(np.diff(ids[order]) == 0)
    if not len(again):
        return order
    best: dict[int, tuple] = {}
    for row in {int(order[i + k]) for i in again for k in (0, 1)}:
        own = (int(labels[row]), vectors[row].as_py(), row)
        best[int(ids[row])] = max(best.get(int(ids[row]), own), own)
    return np.array([r for r in order if int(ids[r]) not in best or best[int(ids[r])][2] == r], np.int64)


def _search(queries: DataFrame, rows: DataFrame, same_label: bool, most: int, scale: int,
            row_blocks: int, query_blocks: int) -> DataFrame:
    """The ``most`` best rows for each query's range of scores."""
    def run(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(there):
            ids, labels = there.column("vec_id").to_numpy(), there.column("label").to_numpy()
            order = _first_of_repeated(ids, labels, there.column("vector"))
            there = there.take(pa.array(order))
            ids, labels = ids[order], labels[order]
            asked = asked.sort_by("anchor_label")  # anchors of one label leave out the same rows
            own, own_labels = asked.column("anchor_id").to_numpy(), asked.column("anchor_label").to_numpy()
            low, high = asked.column("low").to_numpy(), asked.column("high").to_numpy()
            vectors = _vectors(there.column("vector"), scale)
            for length, (who, anchors) in _vectors(asked.column("anchor"), scale).items():
                if length not in vectors:
                    continue
                what, others = vectors[length]

                def allowed(some: slice, left: np.ndarray, who=who, what=what) -> np.ndarray:
                    a, r = who[some][:, None], what[left][None]
                    return ((own_labels[a] == labels[r]) == same_label) & (own[a] != ids[r])

                for a, r, score in best_in_range(anchors, others, allowed, low[who], high[who], most):
                    found.append((own[who[a]], low[who[a]], high[who[a]], ids[what[r]], score))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(
            columns, [pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()], strict=True)],
            names=["anchor_id", "low", "high", "vec_id", "score"])

    each_row = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    each_query = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    left = queries.withColumn("q", F.pmod(F.xxhash64("anchor_id"), F.lit(query_blocks)).cast("int")).withColumn("r", each_row)
    right = rows.withColumn("r", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")).withColumn("q", each_query)
    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(run, FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives among ``vectors`` (``vec_id``, ``label``, ``embedding``).

    A component ``x`` counts as ``floor(scale * x)``, and a score is the inner
    product of two vectors.  The positives of an anchor are the ``positives``
    highest-scoring other rows of its label.  For each, the ``negatives``
    highest-scoring rows of other labels are returned whose score is from
    ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the
    smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null or hold a null or a
    number that isn't finite, take no part.  Of rows that repeat an id, the one
    with the greatest label and vector counts.  Vectors of different lengths
    have no score.  Scores are exact below 2**53.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    root = new_run_dir(spark, "hard-negatives")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    anchors = rows.where(is_anchor).select(*row).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("a")).select(
        F.col("vec_id").alias("anchor_id"), F.col("a.label").alias("anchor_label"), F.col("a.vector").alias("anchor"))
    rows = rows.select(*row)

    sizes = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("length")).first()
    numbers = sizes["n"] * max(sizes["length"], 1)
    row_blocks = max(-(-numbers // BLOCK_NUMBERS), min(spark.sparkContext.defaultParallelism, sizes["n"] // LEAST_ROWS), 1)

    def search(queries: DataFrame, same_label: bool, most: int, name: str) -> DataFrame:
        blocks = max(-(-queries.count() * max(sizes["length"], 1) // BLOCK_NUMBERS), 1)
        found = _search(queries, rows, same_label, most, scale, row_blocks, blocks)
        found.write.parquet(f"{root}/{name}")
        return spark.read.schema(found.schema).parquet(f"{root}/{name}")

    everything = anchors.select("*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    matched = search(everything, True, positives, "positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    bounds = [F.expr(f"({least_percent} * positive_score + 99) div 100").cast("double").alias("low"),
              F.expr(f"{most_percent} * positive_score div 100").cast("double").alias("high")]
    matched = matched.where("positive_score >= 0").select("*", *bounds)
    ranges = matched.select("anchor_id", "low", "high").distinct().where("low <= high")
    found = search(anchors.join(ranges, "anchor_id"), False, negatives, "negatives")
    return matched.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
