"""Schemas of the raw feeds and of the typed tables the load writes."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

# Raw feeds, one row per delivered document.  Lists arrive as comma-joined text
# and times as 'YYYY-MM-DD HH:MM:SS' text.  The user feed may carry its mean
# rating as ``stars`` or as ``average_stars``; both are read.
BIZ_FEED = _schema(
    ("business_id", S), ("name", S), ("city", S), ("state", S), ("postal_code", S),
    ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L), ("categories", S),
)
MEMBER_FEED = _schema(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("useful", L),
    ("funny", L), ("cool", L), ("fans", L), ("stars", D), ("average_stars", D),
    ("elite", S), ("friends", S),
)
REVIEW_FEED = _schema(
    ("review_id", S), ("business_id", S), ("user_id", S), ("stars", D), ("useful", L),
    ("funny", L), ("cool", L), ("text", S), ("date", S),
)
TIP_FEED = _schema(
    ("business_id", S), ("user_id", S), ("text", S), ("date", S), ("compliment_count", L),
)
CHECKIN_FEED = _schema(("business_id", S), ("date", S))

FEEDS = {
    "biz_feed": BIZ_FEED,
    "member_feed": MEMBER_FEED,
    "review_feed": REVIEW_FEED,
    "tip_feed": TIP_FEED,
    "checkin_feed": CHECKIN_FEED,
}

# Typed tables.
BUSINESS = _schema(
    ("business_id", S), ("name", S), ("city", S), ("state", S), ("postal_code", S),
    ("latitude", D), ("longitude", D), ("stars", D), ("review_count", I),
)
BUSINESS_CATEGORY = _schema(("business_id", S), ("category", S))
USER_TABLE = _schema(
    ("user_id", S), ("name", S), ("review_count", I), ("member_since", T), ("useful", I),
    ("funny", I), ("cool", I), ("fans", I), ("average_stars", D),
)
USER_ELITE = _schema(("user_id", S), ("elite", I))
USER_FRIEND = _schema(("user_id", S), ("friend", S))
TIP = _schema(
    ("business_id", S), ("user_id", S), ("tip_text", S), ("tip_date", T), ("compliment_count", I),
)
CHECKIN = _schema(("business_id", S), ("checkin_date", T))
REVIEW = _schema(
    ("review_id", S), ("business_id", S), ("user_id", S), ("stars", D), ("useful", I),
    ("funny", I), ("cool", I), ("review_text", S), ("review_date", T),
)
BASKETS = _schema(("business_id", S), ("category", S), ("city", S))
REJECTS = _schema(("feed", S), ("reason", S), ("raw", S))

TABLES = {
    "business": BUSINESS,
    "business_category": BUSINESS_CATEGORY,
    "user_table": USER_TABLE,
    "user_elite": USER_ELITE,
    "user_friend": USER_FRIEND,
    "tip": TIP,
    "checkin": CHECKIN,
    "review": REVIEW,
}

BUSINESS_DOCUMENT = StructType(BUSINESS.fields + [StructField("categories", ArrayType(S), True)])
USER_DOCUMENT = StructType(
    USER_TABLE.fields
    + [StructField("friends", ArrayType(S), True), StructField("elite", ArrayType(I), True)]
)
