"""Catalog searches run on executors: one request per box and time slice.

The request table is built in Spark (boxes x monthly slices) and spread over
tasks; each task calls the given ``fetcher`` for its requests and yields one
row per request with the status and body, or the error text. A failed request
never borrows another request's events: it simply yields no body. The bodies
are then flattened with the same explicit schema as stored responses.

Searches can be run in rounds: those that failed are asked again, up to a number of attempts. Any service that takes
searches and returns responses will do, a remote one as well as a table of stored responses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeframe.session import materialize
from quakeframe.sources.responses import parse_bodies

# (country, sw_lat, sw_lon, ne_lat, ne_lon, start, end, min_mag, max_mag) -> (http_status, body)
Fetcher = Callable[[dict], tuple[int, str | None]]

#: What makes a search; and a service, which gets searches and the number of the round, and returns one response for each.
SEARCH = ["country", "starttime", "endtime", "minmagnitude", "maxmagnitude"]
SearchService = Callable[[DataFrame, int], DataFrame]

FETCHED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("starttime", T.TimestampNTZType()), T.StructField("endtime", T.TimestampNTZType()),
    T.StructField("minmagnitude", T.DoubleType()), T.StructField("maxmagnitude", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
])


def search_requests(boxes: DataFrame, first_month: str, last_month: str, lo: float = 3.0, hi: float = 10.0):
    """One request per box and calendar month of the range."""
    months = F.sequence(F.lit(first_month + "-01").cast("date"), F.lit(last_month + "-01").cast("date"),
                        F.expr("INTERVAL 1 MONTH"))
    req = boxes.select("*", F.explode(months).alias("_m")).select(
        "country", "sw_lat", "sw_lon", "ne_lat", "ne_lon",
        F.col("_m").cast("timestamp_ntz").alias("starttime"),
        F.add_months("_m", 1).cast("timestamp_ntz").alias("endtime"),
        F.lit(lo).alias("minmagnitude"), F.lit(hi).alias("maxmagnitude"))
    return req.withColumn("request_id", F.xxhash64("country", "starttime", "endtime"))


def fetch_catalog(requests: DataFrame, fetcher: Fetcher, tasks: int | None = None) -> DataFrame:
    """Run ``fetcher`` once per request on executors and return the responses.

    ``tasks`` bounds how many requests run at once. By default, the session's shuffle partitions do.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                status, body, error = None, None, None
                try:
                    status, body = fetcher(req)
                except Exception as exc:  # a failed search is reported, never fatal
                    error = f"{type(exc).__name__}: {exc}"
                out.append({
                    "request_id": req["request_id"], "country": req["country"], "starttime": req["starttime"],
                    "endtime": req["endtime"], "minmagnitude": req["minmagnitude"],
                    "maxmagnitude": req["maxmagnitude"], "requested_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                    "http_status": status, "body": body if status == 200 else None, "error": error,
                })
            yield pd.DataFrame(out, columns=FETCHED.fieldNames())

    spread = requests.repartition(tasks) if tasks else requests.repartition("request_id")
    return spread.mapInPandas(run, FETCHED)


def remote_service(boxes: DataFrame, fetcher: Fetcher, tasks: int | None = None) -> SearchService:
    """A service that runs ``fetcher`` on executors, with the corners of each search's box."""
    def ask(searches: DataFrame, attempt: int) -> DataFrame:
        requests = searches.join(boxes, "country", "left").withColumn("request_id", F.xxhash64(*SEARCH, F.lit(attempt)))
        return fetch_catalog(requests, fetcher, tasks)

    return ask


def stored_answers(responses: DataFrame, attempts: int) -> SearchService:
    """A service that gives a search's stored responses one after the other, and then the last one again and again."""
    search = Window.partitionBy(*SEARCH)
    nth = F.row_number().over(search.orderBy("requested_at", "request_id"))
    kept = responses.withColumn("_nth", nth).filter(F.col("_nth") <= attempts).withColumn("_last", F.max("_nth").over(search))

    def answer(searches: DataFrame, attempt: int) -> DataFrame:
        now = kept.filter(F.col("_nth") == F.least("_last", F.lit(attempt))).drop("_nth", "_last")
        return now.join(searches, SEARCH, "left_semi")

    return answer


def search_in_rounds(searches: DataFrame, service: SearchService, attempts: int = 3) -> DataFrame:
    """The last response to each of the distinct ``searches``, with ``asked``, ``outcome`` and ``features``.

    A search is asked until its response is valid, at most ``attempts`` times, and no search waits for or sees another one's
    response. Each round is written before the next one begins. A search that the service doesn't answer has failed.
    """
    rounds, pending = [], searches
    for attempt in range(1, attempts + 1):
        answered = parse_bodies(service(pending, attempt)).select(
            *SEARCH, "request_id", "http_status", "body", "outcome", F.size("parsed.features").cast("bigint").alias("features"))
        found = pending.join(answered, SEARCH, "left").withColumns({
            "asked": F.lit(attempt).cast("bigint"), "outcome": F.coalesce("outcome", F.lit("http_error"))})
        found = materialize(found.withColumn("features", F.when(F.col("outcome") == "ok", F.col("features"))), "search-round")
        rounds.append(found if attempt == attempts else found.filter("outcome = 'ok'"))
        pending = found.filter("outcome <> 'ok'").select(*SEARCH)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, rounds)
