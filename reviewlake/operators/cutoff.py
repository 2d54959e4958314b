"""Where a running total crosses a budget, found without a global sort.

The rows are range-partitioned on the ordering key; one small aggregation
gives each range's total weight and key bounds.  Only those per-range figures
reach the driver, which finds the range holding the crossing; a window then
runs over that one range alone.  No task ever holds more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import Window
from pyspark.sql import functions as F

# Upper bound on the rows of the one range a window runs over.
MAX_ROWS_PER_RANGE = 1_000_000


def first_over_budget(df: DataFrame, keys: Sequence[str], weight: str, budget: int,
                      ranges: int | None = None) -> tuple[Row, int] | None:
    """The first row, in ``keys`` order, whose running total of ``weight`` exceeds ``budget``.

    Returns that row (all its columns) and the total weight of all rows
    before it, or None when the whole total fits in the budget.  Keys must be
    unique and non-NULL.
    """
    spark = df.sparkSession
    if ranges is None:
        # enough ranges that the one range the window runs over stays bounded
        rows = df.count()
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     -(-rows // MAX_ROWS_PER_RANGE))
    key = F.struct(*[F.col(k) for k in keys])
    ranged = df.select(*keys, weight).repartitionByRange(ranges, *keys)
    stats = (ranged.groupBy(F.spark_partition_id().alias("part"))
             .agg(F.sum(weight).alias("total"), F.min(key).alias("lo"), F.max(key).alias("hi"))
             .collect())
    stats.sort(key=lambda r: tuple(r["lo"]))
    before = 0
    for part in stats:
        if before + part["total"] > budget:
            lo, hi = part["lo"], part["hi"]
            in_range = (key >= F.struct(*[F.lit(v) for v in lo])) & (key <= F.struct(*[F.lit(v) for v in hi]))
            w = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            running = df.where(in_range).withColumn("_run", F.sum(weight).over(w) + F.lit(before))
            row = (running.where(F.col("_run") > budget).orderBy(*keys).first())
            return row, int(row["_run"] - row[weight])
        before += part["total"]
    return None
