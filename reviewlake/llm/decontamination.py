"""Find benchmark items inside training documents.

An item is a few dozen words, a document may hold thousands, so their MinHash
signatures can't be compared as wholes.  Items are partitioned by size; for each
partition a document is seen as overlapping windows of about that size, and an
item and a window that agree in one signature coordinate are candidates.  An
exact count of the item's shingles in the whole document then decides.  A window
says little about items of a few shingles, so these are looked up by each of
their shingles, and items shorter than a shingle by all their words in a row.

Documents never move: each block of items goes to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.steps import Steps
from reviewlake.llm.words import distinct_sorted, shingle_hashes, text_slices, word_hashes

COORDINATES = 40  # misses about one item in a million at a containment of 0.8
BLOCK = 8  # shingles; windows are made of whole blocks
LOW_BITS = 0xFFFF  # of a coordinate's value, looked up before the value itself
FEW_SHINGLES = 8  # items of up to so many are looked up by shingle
ITEMS_AT_ONCE = 10_000  # items sent to the tasks together
BROADCAST_ROWS = 1_000_000  # ids go to all tasks up to here; more are joined by a shuffle

LEAK_SCHEMA = "doc_id long, item_id long, n_shared long, n_item_shingles long, containment double"


def coordinate_salts(count: int) -> np.ndarray:
    """Odd multipliers, one per signature coordinate."""
    return np.random.default_rng(20240607).integers(1 << 16, 1 << 32, count, dtype=np.uint32) | np.uint32(1)


def block_minima(values: np.ndarray, starts: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A signature for each run of ``values`` from one start to the next, a row per
    coordinate."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * salt, starts) for salt in salts], axis=0)


class ItemIndex:
    """Items of one block, partitioned by their number of shingles."""

    def __init__(self, ids: list[int], texts: list[str], size: int, containment: float, least_words: int):
        self.containment, self.size, self.salts = containment, size, coordinate_salts(COORDINATES)
        direct: dict[int, list[tuple[int, int]]] = {}  # by words in a run: its hash and item
        self.items: list[tuple[int, np.ndarray]] = []
        for start, part in text_slices(pa.array(texts, pa.string())):
            hashes, bounds = word_hashes(part)
            runs, run_bounds = shingle_hashes(hashes, bounds, size)
            own, own_bounds = distinct_sorted(runs, run_bounds)
            words = np.diff(bounds)
            for i in np.flatnonzero(words >= max(least_words, 1)):
                item = own[own_bounds[i]:own_bounds[i + 1]]
                if len(item) <= FEW_SHINGLES:
                    direct.setdefault(min(int(words[i]), size), []).extend((int(x), len(self.items)) for x in item)
                self.items.append((ids[start + i], item))
        self.direct = {n: tuple(np.array(c, t) for c, t in zip(zip(*sorted(own), strict=True), (np.uint64, np.int64), strict=True))
                       for n, own in direct.items()}
        classes: dict[int, list[int]] = {}
        for i, (_, own) in enumerate(self.items):
            if len(own) <= FEW_SHINGLES:
                continue
            classes.setdefault(math.ceil(2 * math.log2(len(own))), []).append(i)
        # by class: blocks in a window, then for each coordinate which low bits occur, the sorted values and their items
        self.classes = []
        for members in classes.values():
            longest = max(len(self.items[i][1]) for i in members)
            signatures = np.concatenate(
                [block_minima(self.items[i][1], np.zeros(1, int), self.salts) for i in members], axis=1)
            order = np.argsort(signatures, axis=1, kind="stable")
            occurs = np.zeros((COORDINATES, LOW_BITS + 1), bool)
            np.put_along_axis(occurs, (signatures & LOW_BITS).astype(np.int64), True, axis=1)
            self.classes.append((-(-longest // BLOCK) + 1, occurs, np.take_along_axis(signatures, order, 1),
                                 np.array(members)[order]))

    def candidates(self, runs: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and an item that may be contained in it."""
        counts = np.diff(bounds)
        blocks = -(-counts // BLOCK)
        text = np.repeat(np.arange(len(counts)), blocks)
        first = np.concatenate([[0], np.cumsum(blocks)])
        starts = bounds[:-1][text] + BLOCK * (np.arange(first[-1]) - first[:-1][text])
        if not len(starts):
            return set()
        last = first[1:][text] - 1
        widths = [block_minima(runs, starts, self.salts)]  # over 1, 2, 4 ... blocks
        at, found = np.arange(len(starts)), set()
        for wide, occurs, values, items in self.classes:
            power = wide.bit_length() - 1
            while len(widths) <= power:
                widths.append(np.minimum(widths[-1], widths[-1][:, np.minimum(at + (1 << len(widths) - 1), last)]))
            window = np.minimum(widths[power], widths[power][:, np.minimum(at + wide - (1 << power), last)])
            for k in range(len(self.salts)):
                maybe = np.flatnonzero(occurs[k][window[k] & LOW_BITS])
                low = np.searchsorted(values[k], window[k, maybe], side="left")
                high = np.searchsorted(values[k], window[k, maybe], side="right")
                for i in np.flatnonzero(high > low):
                    found.update((int(text[maybe[i]]), int(j)) for j in items[k, low[i]:high[i]])
        return found

    def few_shingles(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, shared shingles and the item's shingles, for items looked up by shingle."""
        for words, (keys, items) in self.direct.items():
            runs, at = shingle_hashes(hashes, bounds, words)
            low, high = np.searchsorted(keys, runs, side="left"), np.searchsorted(keys, runs, side="right")
            text, shared = np.repeat(np.arange(len(at) - 1), np.diff(at)), {}
            for i in np.flatnonzero(high > low):
                for item in items[low[i]:high[i]].tolist():
                    shared.setdefault((int(text[i]), item), set()).add(int(runs[i]))
            for (t, item), own in shared.items():
                key, whole = self.items[item]
                if len(own) >= self.containment * len(whole):
                    yield t, key, len(own), len(whole)

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Text, item, shared shingles and the item's shingles of every leak."""
        words = word_hashes(texts)
        out = list(self.few_shingles(*words))
        runs, bounds = shingle_hashes(*words, self.size)
        for text, item in sorted(self.candidates(runs, bounds)):
            key, own = self.items[item]
            shared = int(np.isin(own, runs[bounds[text]:bounds[text + 1]]).sum())
            if shared >= self.containment * len(own):
                out.append((text, key, shared, len(own)))
        return sorted(out)


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5,
               least_words: int = 1) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  An item is contained when at least
    ``containment`` of its distinct shingles are in the document; shingles are
    runs of ``shingle_words`` words with A-Z lower-cased.  An item with fewer
    words is one shingle, contained where its words stand in a row.  Items with
    fewer than ``least_words`` words match nothing, as do null and empty texts.  Repeated rows are reported each; empty tables give
    no rows.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, part in text_slices(batch.column("text")):
                    found = index.value.leaks(part)
                    at = pa.array([start + f[0] for f in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(at), *(pa.array([f[i] for f in found], pa.int64()) for i in (1, 2, 3)),
                         pa.array([f[2] / f[3] for f in found], pa.float64())],
                        names=["doc_id", "item_id", "n_shared", "n_item_shingles", "containment"])

        return texts.mapInArrow(run, LEAK_SCHEMA)

    parts = []
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        parts.append(search(spark.sparkContext.broadcast(
            ItemIndex([r[0] for r in block], [r[1] for r in block], shingle_words, containment, least_words))))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], LEAK_SCHEMA)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, columns unchanged.

    Items with fewer words than a shingle are phrases of ordinary text and drop
    nothing.  Rows with a null ``doc_id`` can't be named by :func:`find_leaks`
    and stay.
    """
    leaks = find_leaks(docs, benchmark, containment, shingle_words, least_words=shingle_words).select("doc_id").distinct()
    leaks = Steps(docs.sparkSession, "leaks").store(leaks, "leaks")
    if leaks.count() <= BROADCAST_ROWS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
