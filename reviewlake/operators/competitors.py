"""The nearest businesses of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000  # metres
FINEST = 18  # the cube around the globe is halved this often: cells of about 50 metres
STEP = 2  # places are kept in cells of every second size


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees, in whole metres."""
    half = F.pow(F.sin((F.radians(other_lat) - F.radians(lat)) / 2), 2) + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("bigint")


def _position(level: Column) -> list[Column]:
    """Where a place lies in the cube around the globe, in cells of ``level``.

    In three dimensions neither the poles nor the date line need care.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cells = F.pow(F.lit(2.0), level)
    return [(axis + 1) / 2 * cells for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cell(level: Column, position: list[Column]) -> Column:
    """One number for the level and the cell that holds ``position``."""
    number = level.cast("bigint")
    for axis in position:
        within = F.least(F.floor(axis), F.pow(F.lit(2.0), level).cast("bigint") - 1)
        number = number * (1 << FINEST) + within
    return number


def near_pairs(business: DataFrame, category: DataFrame, most: int = 10) -> DataFrame:
    """Pairs that include the ``most`` nearest competitors of each business, and few others.

    Places are counted per category in ever smaller cells.  The smallest cell
    around a business with enough competitors is searched first: the last of
    the nearest in it bounds how far any of the nearest can be.  Then the few
    cells within that distance are searched, and only pairs no farther apart
    leave the search.  No category is ever paired as a whole, unless it has no
    more than ``most`` businesses.
    """
    placed = (business.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
              .where("NOT (latitude = 0 AND longitude = 0)")
              .groupBy("business_id").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
              .select("business_id", "place.latitude", "place.longitude"))
    own = category.where("category <> ''").groupBy("business_id").agg(F.collect_set("category").alias("categories"))
    shops = placed.join(own, "business_id")
    points = shops.select("business_id", "latitude", "longitude", F.explode("categories").alias("category"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST), F.lit(STEP))).alias("level")
    level = F.col("level")

    # of the businesses at the very same place only the first ids can be among the nearest
    same_place = Window.partitionBy("category", "latitude", "longitude").orderBy("business_id")
    cells = (points.withColumn("nth", F.row_number().over(same_place)).where(F.col("nth") <= most + 1)
             .select(F.col("business_id").alias("competitor_id"), F.col("latitude").alias("other_latitude"),
                     F.col("longitude").alias("other_longitude"), "latitude", "longitude", "category", levels)
             .withColumn("cell", _cell(level, _position(level))).drop("latitude", "longitude", "level")
             .hint("merge"))  # far more rows than the file that they come from lets Spark expect
    distance = distance_m(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude")).alias("distance_m")

    # how far the nearest can be: as far as the last of the nearest in one crowded cell
    crowded = cells.groupBy("category", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    home = (points.select("*", levels).withColumn("cell", _cell(level, _position(level)))
            .join(crowded, ["category", "cell"], "left_semi")
            .groupBy("business_id", "latitude", "longitude").agg(F.max(F.struct("level", "category", "cell")).alias("home"))
            .select("business_id", "latitude", "longitude", "home.category", "home.cell"))
    in_cell = Window.partitionBy("category", "cell", "business_id").orderBy("distance_m")
    reach = (home.join(cells, ["category", "cell"]).where("business_id <> competitor_id")
             .select("category", "cell", "business_id", distance)
             .withColumn("nth", F.row_number().over(in_cell)).where(F.col("nth") <= most).where(F.col("nth") == most)
             .select("business_id", F.col("distance_m").alias("reach")))

    # Cells at least twice as wide as the reach, which is measured with a metre to
    # spare: two along each axis hold all that is near.
    search = shops.join(reach, "business_id", "left").fillna(4 * EARTH_RADIUS, ["reach"])  # no place is farther
    fitting = F.floor(F.log2(EARTH_RADIUS / (F.col("reach") + 1)) / STEP) * STEP
    search = search.withColumn("level", F.greatest(F.least(fitting, F.lit(FINEST)), F.lit(0)).cast("int"))
    axes = ("x", "y", "z")
    radius = F.pow(F.lit(2.0), level) / 2
    search = search.select("*", *[p.alias(a) for a, p in zip(axes, _position(level), strict=True)],
                           ((F.col("reach") + 1) / EARTH_RADIUS * radius).alias("within"))
    for axis in axes:
        search = search.withColumn(f"{axis}_cell", F.explode(F.sequence(
            F.greatest(F.floor(F.col(axis) - F.col("within")), F.lit(0)),
            F.least(F.floor(F.col(axis) + F.col("within")), F.pow(F.lit(2.0), level).cast("bigint") - 1))))
    gaps = [F.greatest(F.col(f"{a}_cell") - F.col(a), F.col(a) - F.col(f"{a}_cell") - 1, F.lit(0.0)) for a in axes]
    from_centre = F.sqrt(sum((F.pow(F.col(f"{a}_cell") + 0.5 - radius, 2) for a in axes), F.lit(0.0)))
    search = (search.where(sum((g * g for g in gaps), F.lit(0.0)) <= F.col("within") * F.col("within"))
              .where(F.abs(from_centre - radius) <= 0.87)  # other cells lie inside the globe or off it
              .select("business_id", "latitude", "longitude", "reach", F.explode("categories").alias("category"),
                      _cell(level, [F.col(f"{a}_cell") for a in axes]).alias("cell")))

    return (search.join(cells, ["category", "cell"]).where("business_id <> competitor_id")
             .select("business_id", "competitor_id", distance, "reach").where("distance_m <= reach").drop("reach"))


def nearest_competitors(business: DataFrame, category: DataFrame, most: int = 10) -> DataFrame:
    """For each business, the ``most`` nearest others that share a category with it.

    Businesses without a valid place take no part; latitude and longitude both 0
    stand for an unknown place.  ``category`` holds trimmed categories, and ''
    is none.  Equal distances in whole metres are ordered by id.  A business id
    that comes with several places counts at the southernmost.
    """
    found = near_pairs(business, category, most)
    # a competitor met in several categories has one distance, so its rows share a position
    order = Window.partitionBy("business_id").orderBy("distance_m", "competitor_id")
    return found.withColumn("position", F.dense_rank().over(order)).where(F.col("position") <= most).select(
        "business_id", "position", "competitor_id", "distance_m").distinct()
