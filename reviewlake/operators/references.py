"""Find which columns refer to a key, declared or not."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from reviewlake.config import new_run_dir

LONG_TEXT = 64  # longer values travel as their SHA-256, one character longer than any plain value


def comparable(column: Column, dtype: DataType) -> Column:
    """A value as text that is equal exactly for equal values of the type."""
    if isinstance(dtype, StringType):
        value = F.trim(column)
        return F.when(F.length(value) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(value, 256))).otherwise(value)
    if isinstance(dtype, (DoubleType, FloatType)):
        column = column + F.lit(0).cast(dtype)  # -0.0 equals 0.0
    return column.cast("string")


def find_references(tables: Mapping[str, DataFrame], orphan_percent: int = 5) -> DataFrame:
    """Columns whose values are found in a key, but for a few.

    A key is a column with values of which none stands in two rows.  Text is
    compared without surrounding spaces, and columns only with others of their
    type.  Returns the referring ``table_name`` and ``column_name``, the
    ``key_table`` and ``key_column``, the ``value_count`` of distinct values and
    the ``orphans`` among them that the key lacks, at most ``orphan_percent``.

    Every column is read once.  Each distinct value then names the columns that
    hold it, and the combinations of columns that occur are counted.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, field.name, field.dataType.simpleString()) for name, df in tables.items() for field in df.schema]
    number = {(table, column): i for i, (table, column, _) in enumerate(columns)}

    def values(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(
            F.lit(number[name, f.name]).alias("at"), F.lit(f.dataType.simpleString()).alias("type"),
            comparable(F.col(f.name), f.dataType).alias("value")) for f in df.schema])).alias("v")).select("v.*").where("value IS NOT NULL")

    path = f"{new_run_dir(spark, 'references')}/values"
    (reduce(DataFrame.unionAll, [values(name, df) for name, df in tables.items()])
     .groupBy("type", "value", "at").agg(F.count(F.lit(1)).alias("in_rows")).write.parquet(path))
    held = spark.read.schema("type string, value string, at int, in_rows long").parquet(path)

    # from here on, only a row per column or pair of columns reaches the driver
    counts = {r["at"]: r for r in held.groupBy("at").agg(F.count(F.lit(1)).alias("distinct"), F.max("in_rows").alias("most")).collect()}
    keys = [at for at, r in counts.items() if r["most"] == 1]
    together = (held.groupBy("type", "value").agg(F.sort_array(F.collect_list("at")).alias("ats"))
                .groupBy("ats").agg(F.count(F.lit(1)).alias("shared")))
    of_keys = F.array_intersect("ats", F.array(*[F.lit(k) for k in keys]).cast("array<int>"))
    shared = (together.withColumn("key", F.explode(of_keys)).withColumn("at", F.explode("ats")).where("at <> key")
              .groupBy("at", "key").agg(F.sum("shared").alias("shared")).collect())
    found = [(*columns[r["at"]][:2], *columns[r["key"]][:2], n, n - r["shared"])
             for r in shared for n in [counts[r["at"]]["distinct"]] if (n - r["shared"]) * 100 <= n * orphan_percent]
    return spark.createDataFrame(sorted(found), "table_name string, column_name string, key_table string, key_column string, "
                                                "value_count bigint, orphans bigint")
