"""Rating and engagement queries over the typed tables.

Every query aggregates its largest input before joining, so the join sees one
row per business or user however many reviews or check-ins a hot business
has; Spark's partial aggregation collapses hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKE_KEYWORDS = ("love", "like")

# The holidays counted by holiday_checkins: (month, day, label), each pooled
# over the years below.
HOLIDAYS = ((2, 14, "14th February"), (7, 4, "4th July"), (12, 31, "31st December"))
HOLIDAY_YEARS = (2016, 2017, 2018)

REVIEW_COUNT_THRESHOLD = 500


def reviews_mentioning(review: DataFrame, keywords: Sequence[str] = LIKE_KEYWORDS) -> DataFrame:
    """Reviews whose text contains a keyword (case-sensitive substring, OR-ed).

    'unlikely' matches 'like', 'Love' does not match 'love'; NULL text never
    matches.  The test reaches the Parquet scan as pushed string filters.
    """
    hit = None
    for word in keywords:
        test = F.col("review_text").contains(word)
        hit = test if hit is None else (hit | test)
    return review.where(hit)


def liked_business_ids(review: DataFrame, keywords: Sequence[str] = LIKE_KEYWORDS) -> DataFrame:
    """Distinct business ids with at least one matching review."""
    return reviews_mentioning(review, keywords).select("business_id").distinct()


def liked_flags(business: DataFrame, review: DataFrame,
                keywords: Sequence[str] = LIKE_KEYWORDS) -> DataFrame:
    """Every business with ``liked`` 1 when a review of it matches, else NULL."""
    liked = liked_business_ids(review, keywords).withColumn("liked", F.lit(1))
    return business.select("business_id", "city").join(liked, "business_id", "left")


def liked_businesses_by_city(business: DataFrame, review: DataFrame,
                             keywords: Sequence[str] = LIKE_KEYWORDS) -> DataFrame:
    """Per city, the number of businesses with a review containing a keyword.

    Every city of ``business`` appears, with 0 when none match.  Matching
    review ids are de-duplicated per business before the join, so a hot
    business crosses the shuffle once per partition.
    """
    return (liked_flags(business, review, keywords)
            .groupBy("city")
            .agg(F.count("liked").alias("businesses"))
            .orderBy(F.col("businesses").desc()))


def holiday_label(ts) -> F.Column:
    """The holiday label of a check-in time, or NULL on any other day."""
    in_years = F.year(ts).isin(*HOLIDAY_YEARS)
    label = None
    for month, day, name in HOLIDAYS:
        cond = in_years & (F.month(ts) == month) & (F.dayofmonth(ts) == day)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def mentions_holiday(raw_dates) -> F.Column:
    """True when a raw check-in list names a counted holiday day.

    A piece is 'YYYY-MM-DD HH:MM:SS', so a list holds a holiday check-in
    only if it contains one of the nine 'YYYY-MM-DD ' texts.  A document
    without one adds no holiday row whether or not it is valid, so dropping
    it before parsing changes nothing; the test reaches the scan as pushed
    string filters.
    """
    hit = None
    for year in HOLIDAY_YEARS:
        for month, day, _ in HOLIDAYS:
            test = raw_dates.contains(f"{year}-{month:02d}-{day:02d} ")
            hit = test if hit is None else (hit | test)
    return hit


def holiday_range(ts) -> F.Column:
    """A plain time range around all holidays, which a Parquet scan can use.

    The holiday test itself is an expression on month and day that no file
    statistic can answer; this range lets stored check-ins skip row groups
    and files outside the counted years before the test runs.
    """
    first = min(HOLIDAY_YEARS)
    last = max(HOLIDAY_YEARS)
    start = min(f"{first}-{m:02d}-{d:02d} 00:00:00" for m, d, _ in HOLIDAYS)
    end = max(f"{last}-{m:02d}-{d:02d} 00:00:00" for m, d, _ in HOLIDAYS)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (
        ts < F.date_add(F.lit(end).cast("timestamp_ntz"), 1).cast("timestamp_ntz"))


def holiday_rows(checkin: DataFrame) -> DataFrame:
    """Check-ins on a counted holiday, as (business_id, checkin_date, holiday)."""
    return (checkin.where(holiday_range(F.col("checkin_date")))
            .select("business_id", "checkin_date", holiday_label(F.col("checkin_date")).alias("holiday"))
            .where(F.col("holiday").isNotNull()))


def holiday_counts(checkin: DataFrame) -> DataFrame:
    """Check-ins per (business_id, holiday); a hot business is pre-counted per partition."""
    return (holiday_rows(checkin).groupBy("business_id", "holiday")
            .agg(F.count(F.lit(1)).alias("checkins")))


def holiday_checkins(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Check-ins per business and holiday, pooled over 2016-2018, most first.

    The holiday is found with an expression on the stored time rather than a
    join to a calendar, so the check-ins are read once and only the matching
    rows reach the aggregation.  business_id is not output: two branches of a
    chain can give identical rows, and both are kept.
    """
    return (holiday_counts(checkin).join(business.select("business_id", "name", "state"), "business_id")
            .select("name", "state", "checkins", "holiday")
            .orderBy(F.col("checkins").desc()))


def popular_businesses(business: DataFrame, min_reviews: int = REVIEW_COUNT_THRESHOLD) -> DataFrame:
    """Businesses with more than ``min_reviews`` reviews; a NULL count fails."""
    return business.where(F.col("review_count") > min_reviews)


def popular_category_rows(business: DataFrame, business_category: DataFrame,
                          min_reviews: int = REVIEW_COUNT_THRESHOLD) -> DataFrame:
    """(category, state, stars) for each category row of a popular business."""
    popular = popular_businesses(business, min_reviews).select("business_id", "state", "stars")
    return business_category.join(popular, "business_id").select("category", "state", "stars")


def category_rating_by_state(business: DataFrame, business_category: DataFrame,
                             min_reviews: int = REVIEW_COUNT_THRESHOLD) -> DataFrame:
    """Mean stars per (category, state) over businesses with more than ``min_reviews``.

    Categories compare exactly as given; pass a trimmed category table to
    group ' Pizza' with 'Pizza'.  Sorted by the mean, descending, NULL first.
    """
    return (popular_category_rows(business, business_category, min_reviews)
            .groupBy("category", "state")
            .agg(F.avg("stars").alias("avg_stars"))
            .orderBy(F.col("avg_stars").desc_nulls_first()))


def first_elite_years(user_elite: DataFrame) -> DataFrame:
    """The smallest elite year of every user with one."""
    return user_elite.groupBy("user_id").agg(F.min("elite").alias("first_elite"))


def years_to_elite(user_table: DataFrame, user_elite: DataFrame) -> DataFrame:
    """Mean of (first elite year - sign-up year) over users with an elite year."""
    joined = user_table.select("user_id", "member_since").join(first_elite_years(user_elite), "user_id")
    return joined.agg(
        F.avg((F.col("first_elite") - F.year("member_since")).cast("double")).alias("avg_years"))


def votes_by_stars(review: DataFrame) -> DataFrame:
    """Per rating: mean and total of each vote kind, and the number of reviews."""
    return review.groupBy("stars").agg(
        F.avg("funny").alias("avg_funny"),
        F.avg("useful").alias("avg_useful"),
        F.avg("cool").alias("avg_cool"),
        F.sum("funny").cast("bigint").alias("sum_funny"),
        F.sum("useful").cast("bigint").alias("sum_useful"),
        F.sum("cool").cast("bigint").alias("sum_cool"),
        F.count("review_id").alias("reviews"),
    )


def daily_checkins(checkin: DataFrame) -> DataFrame:
    """Check-ins per business and calendar day of the stored time."""
    return (checkin.groupBy("business_id", F.to_date("checkin_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("checkins")))


def members_by_signup_year(user_table: DataFrame) -> DataFrame:
    """Users per calendar year of sign-up; users without a sign-up time form the NULL year."""
    return (user_table.groupBy(F.year("member_since").alias("signup_year"))
            .agg(F.count(F.lit(1)).alias("users")))


def votes_by_month(review: DataFrame) -> DataFrame:
    """Per calendar month of the review time ('YYYY-MM'): reviews, mean stars
    and vote totals, oldest month first.  Every version of a review counts."""
    return (review.groupBy(F.date_format("review_date", "yyyy-MM").alias("month"))
            .agg(F.count("review_id").alias("reviews"),
                 F.avg("stars").alias("avg_stars"),
                 F.sum("useful").cast("bigint").alias("sum_useful"),
                 F.sum("funny").cast("bigint").alias("sum_funny"),
                 F.sum("cool").cast("bigint").alias("sum_cool"))
            .orderBy("month"))
