"""The nearest place for each of many points on the globe, by equi-joins on a grid.

Points lie on a unit sphere that is cut into cubes, at levels whose cubes halve
in size. The finest cube of a point that also holds a place bounds the
distance to the nearest one: it lies within the cubes around the point one level up.
Only these are compared, wherever on the globe the point is and however densely
places lie elsewhere.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Cubes of the finest level are about two kilometres wide.
LEVELS = 14


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between the points of two structs of latitude and longitude."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.radians(b["longitude"] - a["longitude"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(at: Column, level: Column, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube of a level that holds a point, or one beside it. Level 0 is a single cube."""
    lat, lon = F.radians(at["latitude"]), F.radians(at["longitude"])
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(level.alias("level"), *[(F.floor((c + 1) * 0.4 * F.pow(F.lit(2.0), level)) + s).alias(axis)
                                            for axis, c, s in zip("xyz", axes, shift)])


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``(key, place, distance_km)`` with the nearest of ``places`` for each of ``points``.

    ``points`` has a unique ``key``, ``places`` a struct ``place``; both have
    ``at``, a struct of valid latitude and longitude. The least ``place`` wins
    among equally near ones. Without places there are no rows.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    # Places at one point share their cubes and distances; the least stands for them.
    sites = places.groupBy("at").agg(F.min("place").alias("place")).select("at", "place", levels) \
        .select(F.col("at").alias("site"), "place", _cube(F.col("at"), F.col("level")).alias("cube"))
    held = points.select("key", "at", levels).withColumn("cube", _cube(F.col("at"), F.col("level"))) \
        .join(sites.select("cube").distinct(), on="cube", how="left_semi")
    around = F.array(*[_cube(F.col("at"), F.col("search"), s) for s in product((-1, 0, 1), repeat=3)])
    asked = held.groupBy("key", "at").agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("search")) \
        .select("key", "at", F.explode(around).alias("cube"))
    best = F.min(F.struct(distance_km(F.col("at"), F.col("site")).alias("distance_km"), "place"))
    return asked.join(sites, on="cube").groupBy("key").agg(best.alias("best")) \
        .select("key", "best.place", "best.distance_km")
