"""Which events were followed by a stronger or a damaging one nearby, without listing pairs of events.

Space is cut into cubes whose points all lie near enough to each other, and time into eighths of the period. The strongest
event of a cube in the seven eighths after an event's own follows it for certain. In a dense swarm that settles nearly
every event, with one row per cube and eighth. Only events that are still open look at single events around them:

- for a stronger one, those that are themselves the strongest of their cube for most of the period, so there are few;
- for a damaging one, all that are left, but they meet damaging events only, and those are rare.

They meet in blocks of many cubes. An event is sent only to the blocks within its reach, as a number with its place,
time and magnitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakeframe.functions.geo import great_circle_km
from quakeframe.operators.sequences import cell_reach, in_blocks, with_cells
from quakeframe.session import materialize

_CUBE = ["cx", "cy", "cz"]

#: Cubes and eighths of a period along each side of a block.
_BLOCK = [12, 12, 12, 16]


def strong_followers(events: DataFrame, days: int = 7, km: float = 50.0, floor: float = 5.5) -> DataFrame:
    """The events with ``stronger`` and ``damaging``: whether a greater magnitude, or one of at least ``floor``, followed.

    An event follows another if it is later by at most ``days`` and at most ``km`` away. ``events`` has one row per event:
    event_id, datetime, latitude, longitude and magnitude, none of them missing.
    """
    about = ["event_id", "latitude", "longitude", "magnitude"]
    points = materialize(with_cells(events.select(*about, "datetime"), km, days / 8).select(
        *about, *_CUBE, "ct", F.unix_micros(F.col("datetime").cast("timestamp")).alias("t")), "events")
    after = Window.partitionBy(*_CUBE).orderBy("ct").rangeBetween(1, 7)
    peaks = points.groupBy(*_CUBE, "ct").agg(F.max("magnitude").alias("peak")).select(
        *_CUBE, "ct", F.coalesce(F.max("peak").over(after), F.lit(float("-inf"))).alias("peak"))
    settled = materialize(points.join(peaks, [*_CUBE, "ct"]).select(
        F.monotonically_increasing_id().alias("id"), *about, "t", *_CUBE, "ct",
        (F.col("peak") > F.col("magnitude")).alias("stronger"), (F.col("peak") >= floor).alias("damaging")), "followers")

    def blocks(a: DataFrame, before: int = 0, after: int = 0, reach: int = 0) -> DataFrame:
        """Events with their block, or all blocks within ``reach`` cubes and so many eighths before and after."""
        placed = in_blocks(a, [*_CUBE, "ct"], _BLOCK, [reach] * 3 + [before], [reach] * 3 + [after])
        return placed.select("id", "latitude", "longitude", "magnitude", "t", "block")

    def followed(a: DataFrame, b: DataFrame, stronger: bool) -> DataFrame:
        """Rows of ``a`` that a row of ``b`` in the same block follows."""
        match = f"a.block = b.block AND b.t > a.t AND b.t <= a.t + {days * 86_400_000_000}"
        near = great_circle_km("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= km
        found = F.expr(match) & (F.col("b.magnitude") > F.col("a.magnitude") if stronger else F.lit(True)) & near
        return a.alias("a").join(b.alias("b"), found, "left_semi")

    reach = cell_reach(km)
    stronger = followed(blocks(settled.filter("NOT stronger"), after=8, reach=reach), blocks(settled), True)
    strong = settled.filter(F.col("magnitude") >= floor)
    damaging = followed(blocks(settled.filter("NOT damaging")), blocks(strong, before=8, reach=reach), False)
    yes, no = F.lit(True), F.lit(False)
    found = stronger.select("id", yes.alias("s"), no.alias("d")).union(damaging.select("id", no, yes))
    found = found.groupBy("id").agg(F.bool_or("s").alias("s"), F.bool_or("d").alias("d"))
    return settled.join(found, "id", "left").select(*about, *[
        (F.col(c) | F.coalesce(f, F.lit(False))).alias(c) for c, f in (("stronger", "s"), ("damaging", "d"))])
