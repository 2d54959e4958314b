"""Pack tokenised documents into as few fixed-size sequences as possible.

The plan depends only on how many pieces have each length, and there are at
most ``capacity`` lengths, so it is made on the driver from a table of that
size.  :func:`plan_sequences` follows the linear grouping scheme:

1. long pieces are sorted by length, cut into groups of equal cardinality, and
   rounded up to the longest length of their group;
2. for these few sizes it looks for the fullest configurations and uses each as
   often as the groups allow;
3. actual pieces take the places, which frees what the rounding had added;
4. short pieces go, longest first, where they leave the least room.

Pieces then find their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.config import new_run_dir
from reviewlake.llm.tokens import word_encoder
from reviewlake.llm.words import text_slices

GROUPS = 1000  # sizes that the configurations are made of
SHORT = 4  # a piece of at most capacity / SHORT tokens is short

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "part int, rank_in_part long")


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many pieces of each size make the fullest sequence that holds one of
    the first size with any left."""
    first = next(i for i, n in enumerate(left) if n)
    layers, reach = [], 1 << sizes[first]  # bit s: a total of s can be reached
    full = (1 << (capacity + 1)) - 1
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), capacity // sizes[i])):
            more = (reach | (reach << sizes[i])) & full
            if more == reach:
                break
            layers.append((i, reach))
            reach = more
    total, chosen = reach.bit_length() - 1, [0] * len(sizes)
    chosen[first] = 1
    for i, before in reversed(layers):
        if not before >> total & 1:
            total -= sizes[i]
            chosen[i] += 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` pieces of each length.

    Each entry ``(length, rank, n, sequence, per_sequence, offset)`` puts the
    pieces of that length with ranks ``rank`` to ``rank + n - 1`` into the
    sequences from ``sequence`` on, ``per_sequence`` into each, from ``offset``.
    """
    out: list[tuple[int, ...]] = []
    ranks = dict.fromkeys(counts, 0)
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first sequence, how many
    opened = 0

    def put(length: int, n: int, sequence: int, per_sequence: int, room: int) -> None:
        out.append((length, ranks[length], n, sequence, per_sequence, capacity - room))
        ranks[length] += n

    long = sorted((x for x in counts if x * SHORT > capacity and counts[x]), reverse=True)
    total = sum(counts[x] for x in long)
    sizes: list[int] = []
    left: list[int] = []
    queues: list[deque[list[int]]] = []
    for length in long:  # equal lengths stay in one group
        if not sizes or left[-1] * groups >= total:
            sizes.append(length)
            left.append(0)
            queues.append(deque())
        left[-1] += counts[length]
        queues[-1].append([length, counts[length]])
    while any(left):
        config = _fullest(sizes, left, capacity)
        times = min(n // c for n, c in zip(left, config, strict=True) if c)
        runs = [(opened, times, capacity)]  # first sequence, how many, room
        opened += times
        for i, c in enumerate(config):
            left[i] -= c * times
            for _ in range(c):
                filled = []
                for first, n, room in runs:
                    while n:
                        length, there = queues[i][0]
                        take = min(n, there)
                        put(length, take, first, 1, room)
                        filled.append((first, take, room - length))
                        first, n = first + take, n - take
                        queues[i][0][1] -= take
                        if take == there:
                            queues[i].popleft()
                runs = filled
        for first, n, room in runs:
            free[room].append((first, n))

    for length in sorted((x for x in counts if x * SHORT <= capacity), reverse=True):
        n, room = counts[length], length
        while n:
            while room < capacity and not free[room]:
                room += 1
            each = room // length
            if not free[room]:
                free[room].append((opened, -(-n // each)))
                opened += -(-n // each)
            first, there = free[room].pop()
            if n < each:
                each = n
            take = min(there, n // each)
            put(length, take * each, first, each, room)
            n -= take * each
            free[room - each * length].append((first, take))
            if take < there:
                free[room].append((first + take, there - take))
    return out


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of every document: its ids' place, number and CRC-32.

    ``part`` and ``rank_in_part`` number the pieces of equal length.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        with word_encoder(tokenizer_path) as encoder:
            for batch in batches:
                for start, texts in text_slices(batch.column("text")):
                    keys = batch.column("doc_id").slice(start, len(texts)).to_pylist()
                    rows = []
                    for key, ids in zip(keys, encoder.encode(texts.to_pylist()), strict=True):
                        ids += end
                        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                            own = ids[at:at + 4 * capacity]
                            length = len(own) // 4
                            rows.append((key, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                            seen[length] += 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [
                            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()], strict=True)],
                        names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank_in_part"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's ids, with ``end_id`` after them, in sequences.

    Only documents of more than ``capacity`` ids are cut.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty
    text is the end id alone; repeated rows and rows with a null id are placed
    each; an empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "pieces")
    cut_pieces(docs, tokenizer_path, capacity, end_id).write.parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)

    in_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in in_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 6)
    by_part = Window.partitionBy("length").orderBy("part")
    before = in_part.select("length", "part", (F.sum("count").over(by_part) - F.col("count")).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank_in_part")).alias("rank"))
    places = spark.sparkContext.broadcast(plan)  # a few entries for each of at most `capacity` lengths

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, _, sequence, each, offset = table[np.searchsorted(keys, length << 44 | rank, side="right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
