"""Check-ins capped at the number of feed documents.

Rows are taken in order of business_id (binary order), then document, then
position in the document's list, and only the first N are kept, N being the
number of feed documents.  Documents of one business may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators import ingest
from reviewlake.operators.cutoff import first_over_budget


def capped_checkins(feed: DataFrame) -> DataFrame:
    """The first ``feed.count()`` check-in rows in (business_id, document, position) order.

    Identical documents are grouped under (business_id, hash of the list), so
    the cut is decided on document groups: every group before the cut is kept
    whole with a filter, and the group at the cut contributes whole copies
    plus a prefix of one more copy.
    """
    cap = feed.count()
    docs = (ingest.checkin_documents_accepted(feed)
            .withColumn("doc_hash", F.xxhash64("date")))
    # one row per group of identical documents; reused by every step of the cut
    groups = (docs.groupBy("business_id", "doc_hash")
              .agg(F.sum("size").alias("rows"), F.max("size").alias("size"))
              .persist())
    found = first_over_budget(groups, ["business_id", "doc_hash"], "rows", cap)
    groups.unpersist()
    times = ingest.checkin_pieces(feed).withColumn("doc_hash", F.xxhash64("date"))
    out_cols = ["business_id", ingest.piece_time(F.col("piece")).alias("checkin_date")]
    if found is None:
        return times.select(*out_cols)
    cut, before = found
    b, h = cut["business_id"], cut["doc_hash"]
    whole = times.where((F.col("business_id") < b)
                        | ((F.col("business_id") == b) & (F.col("doc_hash") < h)))
    remaining = cap - before
    size = int(cut["size"])
    copies, extra = divmod(remaining, size)
    edge = (times.where((F.col("business_id") == b) & (F.col("doc_hash") == h))
            .dropDuplicates(["business_id", "doc_hash", "pos"])
            .withColumn("times_kept", F.lit(copies) + F.when(F.col("pos") < extra, 1).otherwise(0))
            .where(F.col("times_kept") > 0)
            .select(*out_cols, F.explode(F.sequence(F.lit(1), "times_kept")).alias("_copy"))
            .drop("_copy"))
    return whole.select(*out_cols).unionByName(edge)
