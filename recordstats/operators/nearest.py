"""Nearest neighbours on the sphere, by grid cells that grow until the nearest one is certain."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordstats.session import checkpointed

#: Edge of the cells in each round, in radii of the sphere; the last one covers everything.
CELL_SIZES = (0.01, 0.04, 0.16, 0.64, 2.56)


def _on_sphere(places: DataFrame, key: str) -> DataFrame:
    """``places`` with a position as ``id, x, y, z`` on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = places.where("lat is not null and lon is not null")
    return placed.select(F.col(key).alias("id"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cell(size: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*((F.floor(F.col(axis) / size) + by).alias(axis) for axis, by in zip("xyz", shift)))


def nearest(places: DataFrame, others: DataFrame, key: str, other_key: str) -> DataFrame:
    """``(key, other_key)``: for each of ``places`` the nearest of ``others`` by great circle, ties to the smallest key.

    Both have ``lat`` and ``lon`` in degrees; rows without them take no part. Places meet the others in their own
    and the adjoining cells. If the nearest one found is no further away than a cell is wide, none outside can be nearer;
    the rest is tried again with larger cells. So near neighbours never meet those on the other side of the globe.
    """
    open_places, targets, found = checkpointed(_on_sphere(places, key)), checkpointed(_on_sphere(others, other_key)), None
    for size in CELL_SIZES:
        around = F.explode(F.array(*(_cell(size, shift) for shift in product((-1, 0, 1), repeat=3))))
        met = open_places.select("*", around.alias("cell")).join(targets.select(
            _cell(size).alias("cell"), F.col("id").alias("other"), *(F.col(axis).alias(f"other_{axis}") for axis in "xyz")
        ), "cell")
        squared = sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in "xyz")
        best = met.groupBy("id").agg(F.min(F.struct(squared.alias("squared"), "other")).alias("best"))
        sure = checkpointed(best.where(F.col("best.squared") <= size * size).select("id", F.col("best.other").alias("other")))
        found = sure if found is None else found.unionByName(sure)
        open_places = checkpointed(open_places.join(sure, "id", "left_anti"))
        if open_places.isEmpty():
            break
    return found.select(F.col("id").alias(key), F.col("other").alias(other_key))
