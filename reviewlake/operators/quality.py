"""Key and domain audits.

Spark does not enforce keys on files, so each constraint is an audit that
returns the offending values.  ``strict=True`` raises when any are found,
which stops a pipeline the way a violated constraint stops a database load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The keys of the loaded tables: table -> key columns.
PRIMARY_KEYS = {
    "business": ("business_id",),
    "user_table": ("user_id",),
    "tip": ("tip_text", "tip_date"),
    "user_friend": ("user_id", "friend"),
    "user_elite": ("user_id", "elite"),
    "checkin": ("business_id", "checkin_date"),
}

# References between tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("tip", "business_id", "business", "business_id"),
    ("checkin", "business_id", "business", "business_id"),
    ("business_category", "business_id", "business", "business_id"),
    ("baskets", "business_id", "business", "business_id"),
    ("tip", "user_id", "user_table", "user_id"),
    ("user_friend", "user_id", "user_table", "user_id"),
    ("user_friend", "friend", "user_table", "user_id"),
    ("user_elite", "user_id", "user_table", "user_id"),
)

# City spellings accepted in the restaurant baskets.
ALLOWED_CITIES = ("Dallas", "North Las Vegas", "South Las Vegas", "N. Las Vegas", "N Las Vegas",
                  "Las Vegas", "Phoenix", "Denver", "Phoenix Valley")

ID_LENGTH = 22


class AuditFailed(ValueError):
    """Raised by a strict audit that found offending rows."""


def _strict(result: DataFrame, strict: bool, what: str) -> DataFrame:
    if strict and not result.isEmpty():
        raise AuditFailed(f"{what} found violations")
    return result


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(table: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row count.

    Grouping treats NULL as equal to NULL.  Values are reported as text in key
    order; times as 'YYYY-MM-DD HH:MM:SS'.
    """
    any_null = None
    for c in key:
        test = F.col(c).isNull()
        any_null = test if any_null is None else (any_null | test)
    counted = table.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return (counted.where((F.col("rows") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"),
                    F.array(*[F.col(c).cast("string") for c in key]).alias("key_value"),
                    "rows"))


def audit_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping = PRIMARY_KEYS,
                       strict: bool = False) -> DataFrame:
    """Duplicated or NULL key values of every keyed table, with their row counts."""
    result = _union(duplicate_keys(tables[name], name, cols) for name, cols in keys.items())
    return _strict(result, strict, "primary-key audit")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relationship: str) -> DataFrame:
    """Distinct non-NULL child values with no parent, with their row counts.

    The child is counted per value before the anti-join, so a value held by
    many rows crosses the shuffle once per partition.
    """
    counted = (child.where(F.col(child_col).isNotNull())
               .groupBy(F.col(child_col).alias("value"))
               .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("value"))
    return (counted.join(parents, "value", "left_anti")
            .select(F.lit(relationship).alias("relationship"), "value", "rows"))


def audit_foreign_keys(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS,
                       strict: bool = False) -> DataFrame:
    """Orphan child values for each reference; NULL children are never orphans."""
    result = _union(
        orphans(tables[child], ccol, tables[parent], pcol, f"{child}.{ccol}")
        for child, ccol, parent, pcol in references)
    return _strict(result, strict, "reference audit")


def validate_id_length(baskets: DataFrame, length: int = ID_LENGTH) -> DataFrame:
    """Basket rows whose business_id is not ``length`` characters; removes nothing."""
    return baskets.where(F.length("business_id") != length)


def validate_city_domain(baskets: DataFrame, allowed: Sequence[str] = ALLOWED_CITIES) -> DataFrame:
    """Basket rows whose city is NULL or not an allowed spelling; removes nothing."""
    return baskets.where(F.col("city").isNull() | ~F.col("city").isin(*allowed))


def audit_summary(primary_keys: DataFrame, foreign_keys: DataFrame,
                  bad_id_length: DataFrame, bad_city: DataFrame) -> DataFrame:
    """One row per check and subject: how many values and rows offend.

    ``check`` is 'primary key', 'reference', 'id length' or 'city domain';
    ``subject`` is the table or relationship checked.  Checks that found
    nothing have no row.
    """
    keys = (primary_keys.groupBy(F.col("table_name").alias("subject"))
            .agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"))
            .select(F.lit("primary key").alias("check"), "subject", "values", "rows"))
    refs = (foreign_keys.groupBy(F.col("relationship").alias("subject"))
            .agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"))
            .select(F.lit("reference").alias("check"), "subject", "values", "rows"))
    flags = []
    for check, df, col in (("id length", bad_id_length, "business_id"), ("city domain", bad_city, "city")):
        flags.append(df.agg(F.count_distinct(col).alias("values"), F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 0)
                     .select(F.lit(check).alias("check"), F.lit("baskets").alias("subject"), "values", "rows"))
    return _union([keys, refs] + flags).select(
        "check", "subject", F.col("values").cast("bigint"), F.col("rows").cast("bigint"))
