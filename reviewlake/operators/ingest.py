"""Shredding raw feeds into typed tables.

Each function maps feed rows to table rows with column expressions only, so
the whole load is narrow: no shuffle, one pass per feed.  Rows that cannot be
typed are not dropped silently; the matching ``*_rejects`` function returns
them, with the reason, for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import parse_time, split_pieces, trim_spaces

INVALID_TIME = "invalid time"
INVALID_ELITE = "invalid elite"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _raw(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def _rejects(df: DataFrame, feed: str, reason: str, condition: Column) -> DataFrame:
    return df.where(condition).select(
        F.lit(feed).alias("feed"), F.lit(reason).alias("reason"), _raw(df).alias("raw"))


# -- business ---------------------------------------------------------------

def business(feed: DataFrame) -> DataFrame:
    """business table: the nine scalar columns, text unchanged, count as int."""
    return feed.select(
        "business_id", "name", "city", "state", "postal_code",
        F.col("latitude").cast("double"), F.col("longitude").cast("double"),
        F.col("stars").cast("double"), F.col("review_count").cast("int"),
    )


def business_category(feed: DataFrame, trim: bool = False) -> DataFrame:
    """One (business_id, category) row per comma-separated piece.

    Pieces stay untrimmed unless ``trim`` is set, so 'A, B' gives ' B'.
    """
    out = feed.select("business_id", F.explode(split_pieces(F.col("categories"))).alias("category"))
    if trim:
        out = out.withColumn("category", trim_spaces(F.col("category")))
    return out


# -- users ------------------------------------------------------------------

def _member_since() -> Column:
    return parse_time(F.col("member_since"))


def user_table(feed: DataFrame) -> DataFrame:
    """user_table: rows whose sign-up time is NULL or valid.

    The mean rating comes from the feed's ``stars`` when present, else from
    ``average_stars``.
    """
    ok = F.col("member_since").isNull() | _member_since().isNotNull()
    return feed.where(ok).select(
        "user_id", "name", F.col("review_count").cast("int"),
        _member_since().alias("member_since"),
        F.col("useful").cast("int"), F.col("funny").cast("int"), F.col("cool").cast("int"),
        F.col("fans").cast("int"),
        F.coalesce(F.col("stars"), F.col("average_stars")).cast("double").alias("average_stars"),
    )


def _elite_pieces() -> Column:
    return split_pieces(F.col("elite"))


def _is_year(piece: Column) -> Column:
    text = trim_spaces(piece)
    return text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull()


def _elite_ok() -> Column:
    """True when every piece is an integer; NULL for an empty or NULL list."""
    return F.forall(_elite_pieces(), _is_year)


def user_rejects(feed: DataFrame) -> DataFrame:
    """Member rows refused for an invalid sign-up time or an unreadable elite list."""
    bad_time = F.col("member_since").isNotNull() & _member_since().isNull()
    bad_elite = ~F.coalesce(_elite_ok(), F.lit(True))
    return _rejects(feed, "member_feed", INVALID_TIME, bad_time).unionByName(
        _rejects(feed, "member_feed", INVALID_ELITE, bad_elite))


def elite_year_lists(feed: DataFrame) -> DataFrame:
    """Each user's elite years as an integer list, for readable non-empty lists."""
    return (feed.where(_elite_ok())
            .select("user_id", F.transform(_elite_pieces(), lambda p: trim_spaces(p).try_cast("int"))
                    .alias("elite")))


def user_elite(feed: DataFrame) -> DataFrame:
    """One (user_id, elite) integer row per elite year, repeats kept.

    A list with any piece that is not an integer yields no rows; it goes to
    quarantine through :func:`user_rejects`.
    """
    return (feed.where(_elite_ok())
            .select("user_id", F.explode(_elite_pieces()).alias("piece"))
            .select("user_id", trim_spaces(F.col("piece")).try_cast("int").alias("elite")))


def user_friend(feed: DataFrame, trim: bool = False) -> DataFrame:
    """One (user_id, friend) row per comma-separated piece, untrimmed by default."""
    out = feed.select("user_id", F.explode(split_pieces(F.col("friends"))).alias("friend"))
    if trim:
        out = out.withColumn("friend", trim_spaces(F.col("friend")))
    return out


# -- tips and reviews ---------------------------------------------------------

def tip(feed: DataFrame) -> DataFrame:
    """tip table: rows with a valid time; text and date renamed."""
    tip_date = parse_time(F.col("date"))
    return feed.where(tip_date.isNotNull()).select(
        "business_id", "user_id", F.col("text").alias("tip_text"), tip_date.alias("tip_date"),
        F.col("compliment_count").cast("int"),
    )


def tip_rejects(feed: DataFrame) -> DataFrame:
    """Tip rows refused because their time is missing or invalid."""
    return _rejects(feed, "tip_feed", INVALID_TIME, parse_time(F.col("date")).isNull())


def review(feed: DataFrame) -> DataFrame:
    """review table: rows with a valid time; every replay and version kept."""
    review_date = parse_time(F.col("date"))
    return feed.where(review_date.isNotNull()).select(
        "review_id", "business_id", "user_id", F.col("stars").cast("double"),
        F.col("useful").cast("int"), F.col("funny").cast("int"), F.col("cool").cast("int"),
        F.col("text").alias("review_text"), review_date.alias("review_date"),
    )


def review_rejects(feed: DataFrame) -> DataFrame:
    """Review rows refused because their time is missing or invalid."""
    return _rejects(feed, "review_feed", INVALID_TIME, parse_time(F.col("date")).isNull())


# -- check-ins ----------------------------------------------------------------

def _checkin_pieces() -> Column:
    return split_pieces(F.col("date"))


def _checkin_ok() -> Column:
    """True when every piece is a valid time; NULL for an empty or NULL list."""
    return F.forall(_checkin_pieces(), lambda p: parse_time(trim_spaces(p)).isNotNull())


def checkin_pieces(feed: DataFrame) -> DataFrame:
    """Accepted check-in documents shredded to (business_id, date, pos, piece).

    Validity is decided inside the document's row by one pass over its
    pieces, so a hot business's long list never causes a shuffle.  The
    pieces are exploded as text and read as times afterwards, once each.
    """
    accepted = feed.where(_checkin_ok())
    return accepted.select("business_id", "date", F.posexplode(_checkin_pieces()).alias("pos", "piece"))


def piece_time(piece: Column) -> Column:
    """A validated check-in piece read as a zone-less time."""
    # the piece is known to be valid; the cast only changes its type
    return trim_spaces(piece).try_cast("timestamp_ntz")


def checkin_positions(feed: DataFrame) -> DataFrame:
    """Accepted check-ins as (business_id, pos, checkin_date)."""
    return checkin_pieces(feed).select("business_id", "pos", piece_time(F.col("piece")).alias("checkin_date"))


def checkin(feed: DataFrame) -> DataFrame:
    """checkin table: one row per time of every accepted document, uncapped."""
    return checkin_positions(feed).select("business_id", "checkin_date")


def checkin_documents_accepted(feed: DataFrame) -> DataFrame:
    """Accepted, non-empty check-in documents with their number of times."""
    return (feed.where(_checkin_ok())
            .select("business_id", "date", F.size(_checkin_pieces()).alias("size")))


def checkin_rejects(feed: DataFrame) -> DataFrame:
    """Check-in documents refused because one of their times is invalid."""
    return _rejects(feed, "checkin_feed", INVALID_TIME, ~F.coalesce(_checkin_ok(), F.lit(True)))


def feed_rejects(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every feed row the load refuses, as (feed, reason, raw JSON of the row)."""
    return (user_rejects(feeds["member_feed"])
            .unionByName(review_rejects(feeds["review_feed"]))
            .unionByName(tip_rejects(feeds["tip_feed"]))
            .unionByName(checkin_rejects(feeds["checkin_feed"])))


def all_tables(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight typed tables, keyed by table name, as lazy plans."""
    return {
        "business": business(feeds["biz_feed"]),
        "business_category": business_category(feeds["biz_feed"]),
        "user_table": user_table(feeds["member_feed"]),
        "user_elite": user_elite(feeds["member_feed"]),
        "user_friend": user_friend(feeds["member_feed"]),
        "tip": tip(feeds["tip_feed"]),
        "checkin": checkin(feeds["checkin_feed"]),
        "review": review(feeds["review_feed"]),
    }
