"""What similar listings nearby cost: the nearest listings of the same city, room type and size.

Nearest neighbours are found without comparing all listings of a city. Listings at one spot share
one search. Every spot first gets a distance that is sure to hold enough others, taken from spots
next to it along a space-filling order; it then meets only the listings in the grid cells which
that distance touches. The grid is as fine as the spot's surroundings are dense.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.sources.workspace import materialise

EARTH_KM = 6371.0
ALIKE = ["city", "room_type", "accommodates"]
SPOT = [*ALIKE, "latitude", "longitude"]
AXES = ("x", "y", "z")
FINEST = 24  # cells of about a metre


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _latest(clean: DataFrame) -> DataFrame:
    """The last row of each city's listing ids, where it has a place on the map."""
    last = clean.where("is_valid").groupBy("city", "id").agg(
        F.max_by(F.struct("room_type", "accommodates", "price", "latitude", "longitude"), "line_no").alias("row"))
    # Adding zero makes one number of 0.0 and -0.0.
    placed = last.select("city", "id", "row.room_type", "row.accommodates", "row.price",
                         (F.col("row.latitude") + 0.0).alias("latitude"), (F.col("row.longitude") + 0.0).alias("longitude"))
    return placed.where("abs(latitude) <= 90 and abs(longitude) <= 180")  # also drops NaN, which is above all numbers


def _spots(listings: DataFrame, keep: int) -> DataFrame:
    """One row per group of alike listings and place: its `keep` lowest ids with their prices, and its point on the unit sphere."""
    by_id = Window.partitionBy(*SPOT).orderBy("id")
    lowest = listings.withColumn("_nth", F.row_number().over(by_id)).where(F.col("_nth") <= keep)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return lowest.groupBy(*SPOT).agg(F.collect_list(F.struct("id", "price")).alias("members")).select(
        "*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _curve(bits: int = 20) -> Column:
    """A place's number along a curve that keeps near places together: the axes' bits in turn."""
    axes = [F.least(F.floor((F.col(a) + 1) * (1 << (bits - 1))), F.lit((1 << bits) - 1)).cast("long") for a in AXES]
    bit = [F.shiftleft(F.shiftright(axis, k).bitwiseAND(F.lit(1)), 3 * k + n) for k in range(bits) for n, axis in enumerate(axes)]
    return sum(bit[1:], bit[0])


def _with_reach(spots: DataFrame, count: int) -> DataFrame:
    """Add `reach`: a distance in km within which at least `count` other listings lie.

    It is the `count`-th smallest distance to the 2 * `count` spots before and after along the curve.
    Only the first few spots of a group in a task can lack neighbours there; they search the
    whole globe. Tasks get equal ranges of the curve, however large a group is.
    """
    schema, names = T.StructType([*spots.schema, T.StructField("reach", T.DoubleType())]), spots.columns

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            points = rows[list(AXES)].to_numpy()
            group = rows.groupby(ALIKE, dropna=False, sort=False).ngroup().to_numpy()
            near = np.full((len(rows), 4 * count), np.inf)
            for step in range(1, min(2 * count, len(rows) - 1) + 1):
                chord = np.sqrt(((points[step:] - points[:-step]) ** 2).sum(axis=1))
                chord[group[step:] != group[:-step]] = np.inf
                near[step:, step - 1] = chord
                near[:-step, 2 * count + step - 1] = chord
            chord = np.partition(near, count - 1, axis=1)[:, count - 1]
            # A little more than measured, so that rounding never hides the farthest one.
            reach = np.where(np.isinf(chord), 4 * EARTH_KM, 2 * EARTH_KM * np.arcsin(np.minimum(1, chord / 2)) * (1 + 1e-6) + 1e-5)
            yield rows.assign(reach=reach).iloc[len(rows) - len(batch):]
            before = rows[names].tail(2 * count)

    ordered = spots.withColumn("_curve", _curve()).repartitionByRange(*ALIKE, "_curve").sortWithinPartitions(*ALIKE, "_curve").drop("_curve")
    return ordered.mapInPandas(measure, schema)


def comparable_prices(clean: DataFrame, count: int = 10) -> DataFrame:
    """Each listing's price beside the median of its `count` nearest comparable listings.

    Takes cleaned listings and uses the valid ones, the last row of each city and id. Listings
    without a place on the map are left out. Equal distances go to the lower id. A listing with fewer
    than `count` others like it is compared with all of them; without any, the median is null.
    """
    listings = materialise(_latest(clean), "comparable-listings")
    # One more than `count`, since a listing may find itself among the nearest.
    spots = materialise(_with_reach(_spots(listings, count + 1), count), "comparable-spots")
    radius = F.col("reach") / EARTH_KM
    level = F.least(F.lit(FINEST), F.floor(-F.log2(2 * F.least(radius, F.lit(2.0))))).cast("int")

    def cell(value: Column) -> Column:
        return F.floor(value * F.pow(F.lit(2.0), F.col("level"))).cast("long")

    searches = spots.select(*SPOT, "reach", *AXES, radius.alias("radius"), level.alias("level"))
    asking = searches
    for axis in AXES:
        asking = asking.withColumn(f"c{axis}", F.explode(F.sequence(cell(F.col(axis) - F.col("radius")), cell(F.col(axis) + F.col("radius")))))
    asking = asking.select(*ALIKE, F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lon"), "reach", "level", "cx", "cy", "cz")
    offered = spots.join(searches.select(*ALIKE, "level").distinct(), ALIKE).select(
        *SPOT, "members", "level", *(cell(F.col(a)).alias(f"c{a}") for a in AXES))
    distance = distance_km(F.col("from_lat"), F.col("from_lon"), F.col("latitude"), F.col("longitude"))
    met = offered.join(asking, [*ALIKE, "level", "cx", "cy", "cz"]).withColumn("km", distance).where("km <= reach")
    origin = [*ALIKE, "from_lat", "from_lon"]
    nearest = Window.partitionBy(*origin).orderBy("km", "id")
    found = (
        met.select(*origin, "km", F.inline("members")).withColumn("_nth", F.row_number().over(nearest)).where(F.col("_nth") <= count + 1)
        .groupBy(*origin).agg(F.sort_array(F.collect_list(F.struct("km", "id", "price"))).alias("near"))
        .withColumnsRenamed({"from_lat": "latitude", "from_lon": "longitude"})
    )
    others = F.slice(F.filter("near", lambda n: n.id != F.col("id")), 1, count)
    compared = listings.join(found, SPOT).select("city", "id", "price", others.alias("others"))
    prices, size = F.sort_array(F.col("others.price")), F.size("others")
    median = (F.get(prices, F.floor((size - 1) / 2).cast("int")) + F.get(prices, F.floor(size / 2).cast("int"))) / 2
    return compared.select(
        "city", "id", "price", size.cast("long").alias("comparables"), F.when(size > 0, median).alias("median_price"),
        F.when(size > 0, F.array_max("others.km")).alias("farthest_km"))
