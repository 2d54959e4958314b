"""Users and each other: influence, what friends recommend, and coordinated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.config import new_run_dir

FOLLOWED = 0.85  # share of a user's influence that comes from others


def named_friends(users: DataFrame, friends: DataFrame) -> DataFrame:
    """Who names whom (``user_id``, ``friend``), each pair once, among ``users`` only."""
    ids = users.select("user_id").distinct()
    return (friends.where("user_id <> friend").select("user_id", "friend").distinct()
            .join(ids, "user_id", "left_semi")
            .join(ids.select(F.col("user_id").alias("friend")), "friend", "left_semi").select("user_id", "friend"))


def user_influence(users: DataFrame, friends: DataFrame, error: float = 5e-4) -> DataFrame:
    """How influential each user is, where the word of influential users counts more.

    A user passes on a fixed share of the own influence, in equal parts to the
    friends named; who names nobody passes it on to everybody.  The rest is the
    same for all, and influences sum to the number of users.  ``friends`` holds
    trimmed ids.  Returns ``user_id``, ``named_by`` and ``influence``.

    Rounds start from equal influence and go on until no user's value changes by
    more than ``error`` times the fixed part.  All later changes then sum to
    less than ``error`` times the value itself, for every user.
    """
    spark = users.sparkSession
    root = new_run_dir(spark, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    named = stored(named_friends(users, friends), "named")
    names = named.groupBy("user_id").agg(F.count(F.lit(1)).alias("names"))
    named_by = named.groupBy(F.col("friend").alias("user_id")).agg(F.count(F.lit(1)).alias("named_by"))
    current = stored(users.select("user_id").distinct().join(names, "user_id", "left").join(named_by, "user_id", "left")
                     .select("user_id", "names", F.coalesce("named_by", F.lit(0)).alias("named_by"),
                             F.lit(1.0).alias("influence"), F.lit(1.0).alias("before")), "0")
    def state() -> tuple[int, float, float]:
        """Users, the greatest change, and the influence of those who name nobody."""
        row = current.agg(F.count(F.lit(1)), F.max(F.abs(F.col("influence") - F.col("before"))),
                          F.sum(F.when(F.col("names").isNull(), F.col("influence")))).first()
        return row[0], row[1] or 0.0, row[2] or 0.0

    count, _, idle = state()
    rounds, change, base = 0, float("inf"), 1 - FOLLOWED
    while count and change > error * base:
        rounds += 1
        parts = current.where("names > 0").select("user_id", (F.col("influence") / F.col("names")).alias("part"))
        passed = named.join(parts, "user_id").groupBy(F.col("friend").alias("user_id")).agg(F.sum("part").alias("got"))
        value = base + FOLLOWED * (F.coalesce("got", F.lit(0.0)) + F.lit(idle / count))
        current = stored(current.join(passed, "user_id", "left").select(
            "user_id", "names", "named_by", value.alias("influence"), F.col("influence").alias("before")), str(rounds))
        _, change, idle = state()
    return current.select("user_id", F.col("named_by").cast("bigint").alias("named_by"), "influence")


def friend_recommendations(users: DataFrame, friends: DataFrame, business: DataFrame, review: DataFrame,
                           most: int = 10, least_stars: float = 4) -> DataFrame:
    """Up to ``most`` businesses per user that friends liked and the user hasn't reviewed.

    A friend likes a business if the friend's newest rating of it has at least
    ``least_stars``.  Businesses come by how many friends like them, then by id.
    ``friends`` holds trimmed ids.
    """
    rated = review.where("stars IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL").groupBy(
        "user_id", "business_id").agg(F.max(F.struct("review_date", "stars")).alias("newest"))
    liked = (rated.where(F.col("newest.stars") >= least_stars)
             .join(business.select("business_id").distinct(), "business_id", "left_semi")
             .select(F.col("user_id").alias("friend"), "business_id"))
    pairs = friends.where("user_id <> friend").select("user_id", "friend").distinct().join(
        users.select("user_id").distinct(), "user_id", "left_semi")
    counted = pairs.join(liked, "friend").groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("friends"))
    new = counted.join(review.select("user_id", "business_id").distinct(), ["user_id", "business_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("friends").desc(), "business_id")
    return new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        "user_id", "position", "business_id", "friends")


def coordinated_reviewers(review: DataFrame, days: int = 30, least: int = 3) -> DataFrame:
    """Pairs of users who reviewed ``least`` or more of the same businesses within ``days``.

    Returns ``user_id`` and ``other_user_id``, the greater id, with the number
    and the list of the ``businesses`` where some review of one and some review
    of the other are at most ``days`` apart.

    Two users with ``least`` businesses in common also share one outside the
    ``least - 1`` most reviewed businesses of either.  So each user is looked up
    only under the others, and the businesses that everybody reviews bring
    nobody together.  Pairs found this way are then compared as wholes.
    """
    spark = review.sparkSession
    root = new_run_dir(spark, "coordinated")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    # Time is cut into periods of `days`.  Any two reviews of a period are close
    # enough, and of two periods in a row only the last and the first matter.
    width, date = days * 86400, F.col("review_date")
    second = (F.datediff(date.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
              + F.hour(date) * 3600 + F.minute(date) * 60 + F.second(date))
    visits = stored(review.where("user_id IS NOT NULL AND business_id IS NOT NULL").select("user_id", "business_id", second.alias("at"))
                    .groupBy("user_id", "business_id", F.floor(F.col("at") / width).alias("period"))
                    .agg(F.min("at").alias("first"), F.max("at").alias("last")), "visits")
    visited = stored(visits.select("user_id", "business_id").distinct(), "visited")
    popular = visited.join(visited.groupBy("business_id").agg(F.count(F.lit(1)).alias("visitors")), "business_id")
    order = Window.partitionBy("user_id").orderBy(F.col("visitors").desc(), "business_id")
    most_popular = popular.withColumn("place", F.row_number().over(order)).where(F.col("place") < least)
    posted = stored(visits.join(most_popular, ["user_id", "business_id"], "left_anti"), "posted")

    def later(df: DataFrame, *names: str) -> DataFrame:
        """Visits to be met from the same period and from the one before."""
        return df.select(*names, F.col("first").alias("other_first"), F.explode(F.array(F.lit(0), F.lit(1))).alias("step"), "period"
                         ).withColumn("period", F.col("period") - F.col("step"))

    close = (F.col("step") == 0) | (F.col("other_first") - F.col("last") <= width)
    user, other = F.col("user_id"), F.col("other_user_id")
    pairs = stored(posted.join(later(posted, "business_id", user.alias("other_user_id")), ["business_id", "period"])
                   .where(close & F.when(F.col("step") == 0, user < other).otherwise(user != other))
                   .select(F.least(user, other).alias("user_id"), F.greatest(user, other).alias("other_user_id")).distinct(), "pairs")

    # the user with fewer businesses is looked up among those of the other
    sizes = visited.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    sized = pairs.join(sizes, "user_id").join(
        sizes.select(user.alias("other_user_id"), F.col("size").alias("other_size")), "other_user_id")
    smaller = F.col("size") <= F.col("other_size")
    asked = sized.select("user_id", "other_user_id", F.when(smaller, user).otherwise(other).alias("a"),
                         F.when(smaller, other).otherwise(user).alias("b"))
    of_a = asked.join(visits.withColumnRenamed("user_id", "a"), "a").select(
        "user_id", "other_user_id", "b", "business_id", F.col("first").alias("a_first"), F.col("last").alias("a_last"),
        F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step"), "period").withColumn("period", F.col("period") + F.col("step"))
    met = of_a.join(visits.withColumnRenamed("user_id", "b"), ["b", "business_id", "period"]).where(
        F.when(F.col("step") == 0, True).when(F.col("step") == 1, F.col("first") - F.col("a_last") <= width)
        .otherwise(F.col("a_first") - F.col("last") <= width))
    return (met.groupBy("user_id", "other_user_id").agg(F.sort_array(F.collect_set("business_id")).alias("business_ids"))
            .where(F.size("business_ids") >= least)
            .select("user_id", "other_user_id", F.size("business_ids").cast("bigint").alias("businesses"), "business_ids"))
