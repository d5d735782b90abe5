"""Stretches of time: what a set of intervals leaves uncovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered(keys: DataFrame, covered: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, gap_start, gap_end): the longest stretches from ``start`` to ``end`` in no interval of their key.

    ``keys`` lists each key once, and ``covered`` has key, starttime (inclusive) and endtime (exclusive). Intervals may
    overlap, touch, repeat or be reversed; a reversed or empty one covers nothing. Those with the same start are merged
    before they are compared, so a key that was searched very often is no large group.
    """
    first, last = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    begin, stop = F.greatest("starttime", first), F.least("endtime", last)
    inside = covered.filter("endtime > starttime").select(key, begin.alias("begin"), stop.alias("stop")).filter("stop > begin")
    merged = inside.join(keys.select(key), key, "left_semi").groupBy(key, "begin").agg(F.max("stop").alias("stop"))
    # The end of the span closes the last gap.
    marks = merged.unionByName(keys.select(key, last.alias("begin"), last.alias("stop")))
    before = Window.partitionBy(key).orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(before), first)
    return marks.select(key, reached.alias("gap_start"), F.col("begin").alias("gap_end")).filter("gap_start < gap_end")
