"""A grid of the globe that lists, for every cell, the cities that can be nearest somewhere in it.

The cells are those of nested grids: a cell that still has more than a few cities is cut into
16 smaller ones, so crowded regions get small cells and oceans large ones. Every point lies in
exactly one listed cell, which makes the nearest city a single hash lookup for city lists of any
length, followed by a few distances.

City b beats city a all over a cell if the cell lies on b's side of the plane halfway between
them. Each cell's cities are therefore held against the one nearest to its centre.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.session import checkpoint_root

#: Latitude bands of the nested grids; each has twice as many columns. The smallest cells are about 5 km high.
GRIDS = [4 * 4**level for level in range(6)]
#: Cities that a cell may have without being cut.
FEW = 4
#: Indexes with at most this many cells, about 10 MB, are broadcast; larger ones are joined by a shuffle.
BROADCAST_CELLS = 40_000

CITY = ["city", "city_id", "city_lat", "city_lng", "city_timezone"]


def _cell(lat: Column, lon: Column, bands: int) -> Column:
    """Number of the cell of a grid that holds a point; no two cells of all grids share one."""
    size = 180.0 / bands
    row = F.least(F.greatest(F.floor((lat + 90.0) / size), F.lit(0)), F.lit(bands - 1))
    column = F.pmod(F.floor((lon + 180.0) / size), F.lit(2 * bands))
    return row * (2 * bands) + column + bands * bands


def _vector(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _dot(a: list[Column], b: list[Column]) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _possible(listed: DataFrame, bands: int) -> DataFrame:
    """Of the cities listed for each (row, column) of a grid, those that can be nearest in it, and how many these are."""
    half = 90.0 / bands
    lat, lon = (F.col("row") * 2 + 1) * half - 90.0, (F.col("column") * 2 + 1) * half - 180.0
    # No point of the cell is further from its centre than this angle.
    widest = F.cos(F.radians(F.greatest(F.abs(lat) - half, F.lit(0.0))))
    reach = math.radians(half) * F.sqrt(1.0 + widest * widest)
    own = [F.col(c) for c in "xyz"]
    cell = Window.partitionBy("row", "column")
    near = listed.withColumn("closeness", _dot(_vector(lat, lon), own)).withColumn("best", F.max(F.struct("closeness", *"xyz")).over(cell))
    apart = [F.col(f"best.{c}") - F.col(c) for c in "xyz"]
    kept = near.where(F.col("best.closeness") - F.col("closeness") <= F.sqrt(_dot(apart, apart)) * F.sin(reach) + 1e-12)
    return kept.withColumn("n", F.count("*").over(cell)).drop("closeness", "best")


def build_city_index(cities: DataFrame) -> tuple[DataFrame, list[int]]:
    """``_cell`` and ``_near``, the cities that can be nearest to a point of it, one row per listed
    cell; and the grids whose cells are listed.
    """
    checkpoint_root(cities.sparkSession)
    bands = GRIDS[0]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(c) for c, n in (("row", bands), ("column", 2 * bands))]
    vector = [v.alias(c) for c, v in zip("xyz", _vector(F.col("city_lat"), F.col("city_lng")), strict=True)]
    # Of cities at one place only the first by name and id is ever chosen.
    places = cities.groupBy("city_lat", "city_lng").agg(F.min(F.struct("city", "city_id", "city_timezone")).alias("first")).select("city_lat", "city_lng", "first.*")
    listed = places.select(*CITY, *vector, every[0]).select("*", every[1])
    found = []
    for bands in GRIDS:
        possible = _possible(listed, bands).checkpoint()
        done = F.lit(bands == GRIDS[-1]) | (F.col("n") <= FEW)
        number = F.col("row") * (2 * bands) + F.col("column") + bands * bands
        found.append(possible.where(done).groupBy(number.cast("long").alias("_cell")).agg(F.collect_list(F.struct(*CITY)).alias("_near")))
        crowded = possible.where(~done)
        if crowded.isEmpty():
            break
        for side in ("row", "column"):
            crowded = crowded.withColumn(side, F.explode(F.sequence(F.col(side) * 4, F.col(side) * 4 + 3)))
        listed = crowded.drop("n")
    return functools.reduce(DataFrame.unionByName, found).checkpoint(), GRIDS[: len(found)]


_indexes: dict[tuple, tuple[DataFrame, list[int]]] = {}


def city_index(cities: DataFrame) -> tuple[DataFrame, list[int]]:
    """:func:`build_city_index`, built once per session and content of the list."""
    own = F.xxhash64(*CITY)
    content = cities.agg(F.count("*"), F.bit_xor(own), F.sum(F.shiftright(own, 24))).first()
    key = (cities.sparkSession.sparkContext.applicationId, *content)
    if key not in _indexes:
        index, grids = build_city_index(cities)
        _indexes[key] = (F.broadcast(index) if index.count() <= BROADCAST_CELLS else index), grids
    return _indexes[key]


def nearest_city(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``city, city_id, city_timezone, distance_km`` of the nearest valid city.

    Points need non-null coordinates (others are dropped). Ties in distance go to the smaller
    city name, then the smaller city id. No cities means no rows. The distance has no cut-off.

    Each point looks up the one listed cell that holds it and takes the smallest haversine
    distance to the few cities there. The index has a size limit for being broadcast; beyond
    it the same join shuffles points and cells, and adaptive execution splits crowded cells.
    """
    index, grids = city_index(cities)
    at = F.col(lat), F.col(lon)
    cells = F.explode(F.array(*[_cell(*at, bands) for bands in grids]))
    found = points.where(at[0].isNotNull() & at[1].isNotNull()).withColumn("_cell", cells).join(index, "_cell")

    def measured(city: Column) -> Column:
        distance = haversine_km(*at, city["city_lat"], city["city_lng"]).alias("distance_km")
        return F.struct(distance, city["city"].alias("city"), city["city_id"].alias("city_id"), city["city_timezone"].alias("city_timezone"))

    few = [F.get("_near", F.lit(i)) for i in range(FEW)]
    best = F.least(*[F.when(city.isNotNull(), measured(city)) for city in few])
    # Only the smallest cells can have more.
    best = F.when(F.size("_near") <= FEW, best).otherwise(F.array_min(F.transform("_near", measured)))
    return found.withColumn("_best", best).select(*points.columns, *[F.col("_best")[c].alias(c) for c in ("city", "city_id", "city_timezone", "distance_km")])


