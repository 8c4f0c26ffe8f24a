"""Restaurants that compete for the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import clean_key
from tiffin.operators.nearest import nearest_of_group
from tiffin.sources import tables


def nearest_competitors(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For every restaurant the ``k`` nearest others of its category.

    Categories are compared without case and outer spaces.  Restaurants without a category
    or a usable position neither have nor are competitors."""
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    restaurants = tables.restaurants(spark, source_dir).where(F.col("category").isNotNull() & usable).dropDuplicates(["id"])
    found = nearest_of_group(restaurants.select("id", clean_key("category").alias("group"), "latitude", "longitude"), k)
    return found.select("id", "rank", F.col("other_id").alias("competitor_id"), "distance_km")


NEAREST_COMPETITORS_SQL = """
WITH r AS (SELECT DISTINCT id, upper(trim(category, ' ')) AS category, latitude + 0.0 AS lat, longitude + 0.0 AS lon FROM restaurant_detail
           WHERE category IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
     p AS (SELECT a.id, b.id AS competitor_id,
                  2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2
                                               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
           FROM r a JOIN r b ON a.category = b.category AND a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_km, competitor_id) AS INTEGER) AS rank, competitor_id, distance_km
FROM p QUALIFY rank <= 5
"""
