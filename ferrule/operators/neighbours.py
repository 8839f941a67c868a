"""The nearest earlier rows on a map, exact and without comparing all pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.ranking import running_sums
from ferrule.session import cut_lineage

EARTH_METRES = 6_371_000.0
FINEST, STEP = 20, 2
PLACE = ["latitude", "longitude", "day"]


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres between points given in degrees."""
    half_lat, half_lon = (F.sin(F.radians(b - a) / 2) for a, b in ((lat1, lat2), (lon1, lon2)))
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.round(F.lit(2 * EARTH_METRES) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("long")


def _cells(level: int, around: int) -> Column:
    """Keys of the map cells within ``around`` cells of a point; a level has 2^level cells around the equator."""
    across = 2**level
    x, y = (F.floor((F.col(c) + o) * across / 360) for c, o in (("longitude", 180), ("latitude", 90)))
    near = range(-around, around + 1)
    return F.array_distinct(F.array(*[(y + j) * across + F.pmod(x + i, F.lit(across)) for i in near for j in near]))


def _covered(level: int) -> Column:
    """Metres around a point that its cell and the eight next to it surely cover."""
    if level == 0:
        return F.lit(math.inf)
    side = math.radians(360 / 2**level)
    return EARTH_METRES * F.least(F.lit(side), F.asin(F.lit(math.sin(side)) * F.cos(F.radians("latitude"))))


def nearest_earlier(rows: DataFrame, k: int = 5) -> DataFrame:
    """Add ``nearest``: the k nearest rows of an earlier date as (metres, id, value), nearest first.

    ``rows`` hold id, date, latitude, longitude and value. Equal distances go to the later date, then the lower id.
    Rows without a date or place have none and are none. Each place looks around itself in cells that grow until they surely
    hold its k nearest, so a row meets only its surroundings. The days before a date are a few spans of 1, 2, 4, ... days,
    and rows meet by span and cell: later rows are never compared. Rows of one place and date share one search.
    """
    known = rows
    for c in ("date", "latitude", "longitude"):
        known = known.where(F.col(c).isNotNull() & ~F.isnan(c))
    per_date = known.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    dates = running_sums(per_date, [], ["date"], {"day": F.lit(1), "earlier": F.col("n")})
    dates = cut_lineage(dates.select("date", (F.col("day") - 1).alias("day"), (F.col("earlier") - F.col("n")).alias("earlier")))
    sizes = dates.count().bit_length()
    known = cut_lineage(known.join(dates, "date"))

    # Of one place and date, only the k lowest ids can be among anyone's nearest.
    first = Window.partitionBy(*PLACE).orderBy("id")
    offered = known.withColumn("i", F.row_number().over(first)).where(F.col("i") <= k)
    spans = F.expr(f"transform(filter(sequence(0, {sizes}), b -> shiftright(day, b) % 2 = 0), b -> shiftright(day, b) * 64 + b)")
    offered = offered.select("id", "value", *PLACE, F.explode(spans).alias("span")).persist()
    before = F.expr(f"transform(filter(sequence(0, {sizes}), b -> shiftright(day, b) % 2 = 1), b -> (shiftright(day, b) - 1) * 64 + b)")
    asking = known.where("earlier > 0").select(*PLACE, "earlier").distinct()

    found = []
    for level in range(FINEST, -1, -STEP):
        looks = asking.select("*", F.explode(before).alias("span")).select("*", F.explode(_cells(level, 1)).alias("cell"))
        there = offered.select("span", _cells(level, 0)[0].alias("cell"), "id", "value", F.col("day").alias("day_there"),
                               F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        met = looks.join(there, ["span", "cell"]).withColumn(
            "metres", metres_between(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
        closest = Window.partitionBy(*PLACE).orderBy("metres", F.desc("day_there"), "id")
        best = met.withColumn("i", F.row_number().over(closest)).where(F.col("i") <= k)
        lists = best.groupBy(*PLACE, "earlier").agg(
            F.array_sort(F.collect_list(F.struct("i", "metres", "id", "value"))).alias("nearest"))
        all_seen = F.size("nearest") == F.least(F.col("earlier"), F.lit(k))
        sure = (F.col("earlier") <= k) | (F.element_at("nearest", -1)["metres"] + 1 <= _covered(level))
        settled = cut_lineage(lists.where(all_seen & sure))
        found.append(settled.select(*PLACE, F.transform("nearest", lambda x: x.dropFields("i")).alias("nearest")))
        asking = cut_lineage(asking.join(settled, PLACE, "left_anti"))
        if asking.isEmpty():
            break
    offered.unpersist()
    lists = found[0]
    for more in found[1:]:
        lists = lists.unionByName(more)
    lists = known.select("id", *PLACE).join(lists, PLACE).select("id", "nearest")
    return rows.join(lists, "id", "left").withColumn("nearest", F.coalesce("nearest", F.array()))
