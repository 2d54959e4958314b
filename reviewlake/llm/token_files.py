"""Token ids of a corpus in ORC files, in document order.

Every document's ids are one row of an integer list column, which ORC stores
run-length encoded.  Rows are sorted by document id across and within files;
row indexes and Bloom filters on the id let a reader skip stripes, and several
tasks can read the stripes of one file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tokens import word_encoder
from reviewlake.llm.words import list_array, text_slices

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path``.

    A null or empty text gives the end id alone.  A null document id sorts
    first; rows that repeat an id stand together, ordered by text.  An empty
    table gives files without rows.  Other columns are not stored.
    """
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        with word_encoder(tokenizer_path) as encoder:
            for batch in batches:
                for start, texts in text_slices(batch.column("text")):
                    ids = [x + end for x in encoder.encode(texts.to_pylist())]
                    counts = np.array([len(x) // 4 for x in ids], np.int64)
                    bounds = np.concatenate([[0], np.cumsum(counts)])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, len(texts)),
                         pa.array(np.full(len(ids), part), pa.int32()), pa.array(before + bounds[:-1], pa.int64()),
                         pa.array(counts, pa.int64()),
                         list_array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32), bounds, pa.int32())],
                        names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                    before += int(bounds[-1])

    rows = ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>")
    rows.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before, so that a document
    can be found in the corpus seen as one long run of ids.
    """
    rows = spark.read.schema(
        "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>").orc(path)
    # one row per written part
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace the column ``ids`` by ``ids_crc32``, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            bounds = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            kept = [n for n in batch.schema.names if n != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sums, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    return tokens.mapInArrow(run, tokens.drop("ids").withColumn("ids_crc32", F.lit(0).cast("long")).schema)
