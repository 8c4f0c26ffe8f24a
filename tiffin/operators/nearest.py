"""Nearest neighbours on the globe, found block by block.

Places are sorted along a curve that keeps neighbours together, and cut into blocks of equal
size, however dense they lie.  Every place first looks through its own block.  The distance
that this leaves to beat says which other blocks can hold anything nearer, mostly none or a
few, and only those are searched, too.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import shared_root

EARTH_KM = 6371.0
#: A block has 2 to the power of this many places at most.
BLOCK_BITS = 8
#: Covers rounding in comparisons of distances, in radii of the sphere (a hundredth of a millimetre).
MARGIN = 1e-12
PLACE = ["group", "latitude", "longitude"]
LIST_SCHEMA = "group string, latitude double, longitude double, km array<double>, ids array<string>"


def _distances_km(places: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """The great-circle distance between every place and every other, in degrees."""
    lat_a, lon_a = (np.radians(places[c].to_numpy())[:, None] for c in PLACE[1:])
    lat_b, lon_b = (np.radians(others[c].to_numpy()) for c in PLACE[1:])
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _nearest_in_block(places: pd.DataFrame, block: pd.DataFrame, n: int) -> Iterable[pd.DataFrame]:
    """The ``n`` nearest ids of a block for each place; equal distances rank by id."""
    ids = np.concatenate(block["ids"].to_numpy())
    order = np.argsort(ids, kind="stable")
    at, ids = np.repeat(np.arange(len(block)), block["ids"].map(len))[order], ids[order]
    for first in range(0, len(places), 1 << BLOCK_BITS):
        some = places.iloc[first : first + (1 << BLOCK_BITS)]
        km = _distances_km(some, block)[:, at]
        best = np.argsort(km, axis=1, kind="stable")[:, :n]
        yield some[PLACE].assign(km=list(np.take_along_axis(km, best, 1)), ids=list(ids[best]))


def _curve(latitude: Column, longitude: Column) -> Column:
    """The place on a Z-order curve: the bits of both coordinates in turn."""
    def spread(share: Column) -> Column:
        bits = F.floor(share * (2**24 - 1)).cast("long")
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spread((latitude + 90) / 180).bitwiseOR(F.shiftleft(spread((longitude + 180) / 360), 1))


def _gap(low: dict[str, Column], high: dict[str, Column]) -> Column:
    """The straight distance between two boxes: ``low`` and ``high`` hold, per axis, how far one lies beyond the other."""
    return F.sqrt(sum(F.pow(F.greatest(low[a], high[a], F.lit(0.0)), 2) for a in low))


def nearest_of_group(points: DataFrame, k: int) -> DataFrame:
    """For every point the ``k`` nearest others of its group, or all if there are fewer.

    ``points`` has a unique ``id``, a ``group``, ``latitude`` and ``longitude`` in degrees.  Returns
    ``id``, ``rank`` from 1, ``other_id`` and ``distance_km``; equal distances rank by id.

    Places are searched, not points: at one place only the first k + 1 ids can be among
    anybody's nearest, so many points at the same place cost no more than a few.
    """
    shared_root(points.sparkSession)
    # Zero and minus zero are the same place.
    points = points.select("id", "group", *[(F.col(c).cast("double") + 0.0).alias(c) for c in PLACE[1:]]).checkpoint()
    first = points.withColumn("at", F.row_number().over(Window.partitionBy(*PLACE).orderBy("id"))).where(F.col("at") <= k + 1)
    places = first.groupBy(*PLACE).agg(F.collect_list("id").alias("ids")).withColumn("curve", _curve(F.col("latitude"), F.col("longitude")))
    in_order = places.repartitionByRange("group", "curve").sortWithinPartitions("group", "curve").drop("curve")
    places = in_order.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).checkpoint()

    own = places.groupBy("group", "block").applyInPandas(
        lambda block: pd.concat(_nearest_in_block(block, block, k + 1)).assign(block=block["block"].iloc[0]), f"{LIST_SCHEMA}, block long"
    ).checkpoint()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A place without k + 1 ids in its block may have to look anywhere.
    reach = F.when(F.size("ids") == k + 1, 2 * F.sin(F.array_max("km") / (2 * EARTH_KM)) + MARGIN).otherwise(2.0 + MARGIN)
    searching = own.select(*PLACE, "block", reach.alias("reach")).withColumns(axes)
    ends = [f(a).alias(f"{side}_{a}") for a in axes for side, f in (("low", F.min), ("high", F.max))]
    boxes = searching.groupBy("group", "block").agg(F.max("reach").alias("most"), *ends).checkpoint()
    others = boxes.select("group", F.col("block").alias("other"), *[F.col(f"{side}_{a}").alias(f"other_{side}_{a}") for a in axes for side in ("low", "high")])
    apart = _gap({a: F.col(f"other_low_{a}") - F.col(f"high_{a}") for a in axes}, {a: F.col(f"low_{a}") - F.col(f"other_high_{a}") for a in axes})
    near = boxes.join(others, "group").where((F.col("block") != F.col("other")) & (apart <= F.col("most"))).select("block", *others.columns)
    away = _gap({a: F.col(f"other_low_{a}") - F.col(a) for a in axes}, {a: F.col(a) - F.col(f"other_high_{a}") for a in axes})
    visits = searching.join(near, ["group", "block"]).where(away <= F.col("reach")).select(*PLACE, F.col("other").alias("block"))

    def visited(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([visitors[PLACE].iloc[:0].assign(km=None, ids=None), *_nearest_in_block(visitors, block, k + 1)])

    beyond = visits.groupBy("group", "block").cogroup(places.groupBy("group", "block")).applyInPandas(visited, LIST_SCHEMA)
    lists = own.drop("block").union(beyond).select(*PLACE, F.arrays_zip("km", "ids").alias("nearest"))
    found = lists.groupBy(*PLACE).agg(F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, k + 1).alias("nearest"))
    others = F.filter("nearest", lambda n: n["ids"] != F.col("id"))
    listed = points.join(found, PLACE).select("id", F.posexplode(F.slice(others, 1, k)).alias("at", "other"))
    return listed.select("id", (F.col("at") + 1).alias("rank"), F.col("other.ids").alias("other_id"), F.col("other.km").alias("distance_km"))
