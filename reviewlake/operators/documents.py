"""Re-nesting child tables into parent documents.

Each child table is aggregated to one list per parent key before it is joined,
so a user's friends and elite years never multiply each other, and the join
sees one row per parent.  Lists are sorted so a document is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.documents import clean_document, row_json


def _lists(child: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    return child.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(alias))


def category_lists(business_category: DataFrame) -> DataFrame:
    """Each business id with the sorted list of its category pieces, repeats kept."""
    return _lists(business_category, "business_id", "category", "categories")


def business_documents(business: DataFrame, business_category: DataFrame) -> DataFrame:
    """Each business with ``categories``: its category pieces, NULL when none."""
    cats = category_lists(business_category)
    return business.join(cats, "business_id", "left").select(*business.columns, "categories")


def user_documents(user_table: DataFrame, user_friend: DataFrame, user_elite: DataFrame) -> DataFrame:
    """Each user with ``friends`` and ``elite`` lists, each NULL when empty."""
    friends = _lists(user_friend, "user_id", "friend", "friends")
    elite = _lists(user_elite, "user_id", "elite", "elite")
    return (user_table.join(friends, "user_id", "left").join(elite, "user_id", "left")
            .select(*user_table.columns, "friends", "elite"))


def flat_documents(table: DataFrame) -> DataFrame:
    """One JSON document per row, every column present, NULL as JSON null."""
    return table.select(row_json(table).alias("doc"))


def remove_nulls(documents: DataFrame, collection: str) -> DataFrame:
    """Documents as cleaned JSON objects, tagged with their collection."""
    return documents.select(F.lit(collection).alias("collection"), clean_document(documents).alias("doc"))
