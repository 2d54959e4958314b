"""Connected components of a large graph, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.steps import Steps


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component``, one row for every node but those that
    are the smallest of their component.  Each round links a node's larger
    neighbours, then its smaller ones, to its smallest neighbour, until every
    node hangs on the smallest of all; the number of rounds grows with the
    logarithm of the component size.  Every round is written to the shared
    folder, which also cuts the lineage.
    """
    steps = Steps(edges.sparkSession, "components")
    stored = steps.store

    def hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
        """Link the neighbours ``b`` of each node ``a`` to the smallest of them all."""
        smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
        linked = pairs.join(smallest.withColumn("m", F.least("a", "m")), "a")
        if larger_only:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # all neighbours are smaller; the node itself hangs on the smallest, too
        return linked.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "0")
    before, rounds = state(current), 0
    while True:
        rounds += 1
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current = stored(hang(hang(both, True), False), str(rounds))
        steps.keep(str(rounds))
        now = state(current)
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
