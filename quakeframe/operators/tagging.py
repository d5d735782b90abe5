"""Point-in-box tagging of events with countries.

The country loop of a per-box search is a range join: every event is paired
with every box that contains it. A plain range join would be a nested loop
(events x boxes). Instead each box is cut into grid cells of ``cell_deg``
degrees and each event gets the one cell holding its point, so the join is an
equi-join on the cell followed by the exact containment test. A point lies in
exactly one cell, so no pair is produced twice.

The exploded box table is small and fixed by the number of boxes, not by the
events. It is counted first and broadcast only under ``BROADCAST_CELL_LIMIT``;
above that the join falls back to a shuffled hash or sort-merge join on the
cell, where adaptive execution splits cells that hold a hot region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeframe.functions.geo import in_box
from quakeframe.functions.parsing import nan_to_null

DEFAULT_CELL_DEG = 10.0
BROADCAST_CELL_LIMIT = 2_000_000

_BOX_COLS = ["sw_lat", "sw_lon", "ne_lat", "ne_lon"]


def _cell_range(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def box_cells(boxes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (box, grid cell the box touches), with the box corners kept.

    Latitudes are clamped to [-90, 90] and longitudes to [-180, 180]; a box
    crossing the date line covers [sw_lon, 180] and [-180, ne_lon].
    """
    c = float(cell_deg)
    usable = F.lit(True)
    for col in _BOX_COLS:
        usable = usable & F.col(col).isNotNull() & ~F.isnan(col)
    usable = usable & (F.col("sw_lat") <= F.col("ne_lat"))

    def cell(x: Column) -> Column:
        return F.floor(x / c).cast("bigint")

    lat_cells = _cell_range(cell(F.greatest("sw_lat", F.lit(-90.0))), cell(F.least("ne_lat", F.lit(90.0))))
    plain_lon = _cell_range(cell(F.greatest("sw_lon", F.lit(-180.0))), cell(F.least("ne_lon", F.lit(180.0))))
    wrapped_lon = F.concat(
        _cell_range(cell(F.greatest("sw_lon", F.lit(-180.0))), cell(F.lit(180.0))),
        _cell_range(cell(F.lit(-180.0)), cell(F.least("ne_lon", F.lit(180.0)))),
    )
    lon_cells = F.when(F.col("sw_lon") > F.col("ne_lon"), wrapped_lon).otherwise(plain_lon)
    return (
        boxes.filter(usable)
        .select("country", *_BOX_COLS, F.explode(lat_cells).alias("cell_lat"), lon_cells.alias("_lons"))
        .select("country", *_BOX_COLS, "cell_lat", F.explode(F.array_distinct("_lons")).alias("cell_lon"))
    )


def _sized_lookup(cells: DataFrame, limit: int) -> DataFrame:
    """Broadcast the cell table only when its counted size is under ``limit``."""
    return F.broadcast(cells) if cells.count() <= limit else cells


def _events_with_cell(events: DataFrame, cell_deg: float, lat: str, lon: str) -> DataFrame:
    c = float(cell_deg)
    return events.withColumns({
        "_cell_lat": F.floor(nan_to_null(F.col(lat)) / c).cast("bigint"),
        "_cell_lon": F.floor(nan_to_null(F.col(lon)) / c).cast("bigint"),
    })


def _join(events, boxes, how, cell_deg, lat, lon, broadcast_limit):
    cells = _sized_lookup(box_cells(boxes, cell_deg).withColumnRenamed("country", "_box"), broadcast_limit)
    ev = _events_with_cell(events, cell_deg, lat, lon)
    cond = (
        (ev["_cell_lat"] == cells["cell_lat"]) & (ev["_cell_lon"] == cells["cell_lon"])
        & in_box(ev[lat], ev[lon], cells["sw_lat"], cells["sw_lon"], cells["ne_lat"], cells["ne_lon"])
    )
    return ev.join(cells, cond, how)


def tag_country(
    events: DataFrame,
    boxes: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
    lat: str = "latitude",
    lon: str = "longitude",
    broadcast_limit: int = BROADCAST_CELL_LIMIT,
    keep_untagged: bool = False,
) -> DataFrame:
    """Join events with every box containing their point; adds ``country``.

    Events in overlapping boxes give one row per box. Events in no box are dropped, or kept without a
    country if ``keep_untagged`` is set.
    """
    cols = [c for c in events.columns if c != "country"]
    joined = _join(events, boxes, "left" if keep_untagged else "inner", cell_deg, lat, lon, broadcast_limit)
    return joined.select(*[F.col(c) for c in cols], F.col("_box").alias("country"))


def untagged(
    events: DataFrame,
    boxes: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
    lat: str = "latitude",
    lon: str = "longitude",
    broadcast_limit: int = BROADCAST_CELL_LIMIT,
) -> DataFrame:
    """Events whose point lies in no box (an anti-join, no shuffle of the events)."""
    joined = _join(events, boxes, "left_anti", cell_deg, lat, lon, broadcast_limit)
    return joined.select(*events.columns)


def overlap_events(tagged: DataFrame) -> DataFrame:
    """Events tagged with two or more countries, with the sorted country names."""
    return (
        tagged.groupBy("event_id")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"))
        .withColumn("n_countries", F.size("countries"))
        .filter(F.col("n_countries") >= 2)
    )


def _lon_intervals(prefix: str) -> Column:
    sw, ne = F.col(f"{prefix}.sw_lon"), F.col(f"{prefix}.ne_lon")
    iv = lambda lo, hi: F.struct(lo.alias("lo"), hi.alias("hi"))
    return F.when(sw > ne, F.array(iv(sw, F.lit(180.0)), iv(F.lit(-180.0), ne))).otherwise(F.array(iv(sw, ne)))


def overlapping_boxes(boxes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Pairs of boxes that overlap or touch (closed ranges, date-line aware).

    Candidate pairs come from a self equi-join on shared grid cells, never from
    a cross join; the exact interval test then decides.
    """
    cells = box_cells(boxes, cell_deg).select("country", "cell_lat", "cell_lon")
    a, b = cells.alias("a"), cells.alias("b")
    candidates = (
        a.join(b, (F.col("a.cell_lat") == F.col("b.cell_lat")) & (F.col("a.cell_lon") == F.col("b.cell_lon"))
               & (F.col("a.country") < F.col("b.country")))
        .select(F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"))
        .distinct()
    )
    ba = boxes.select(F.col("country").alias("country_a"), F.struct(*_BOX_COLS).alias("ba"))
    bb = boxes.select(F.col("country").alias("country_b"), F.struct(*_BOX_COLS).alias("bb"))
    pairs = candidates.join(ba, "country_a").join(bb, "country_b")
    lat_ok = (F.col("ba.sw_lat") <= F.col("bb.ne_lat")) & (F.col("bb.sw_lat") <= F.col("ba.ne_lat"))
    lon_ok = F.exists(
        _lon_intervals("ba"),
        lambda x: F.exists(_lon_intervals("bb"), lambda y: (x["lo"] <= y["hi"]) & (y["lo"] <= x["hi"])),
    )
    return pairs.filter(lat_ok & lon_ok).select("country_a", "country_b")
