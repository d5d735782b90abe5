"""Judge page captures by dated URL lists, as the lists stood when each page was fetched.

A list's history is a log of rules that were added and removed. Each addition is valid until the rule's next
entry. A capture is matched with the rules for its page, its host and the domains above, and every
rule counts that was valid at fetch time.

The as-of join is an equality join on rule and calendar month: a validity interval has a row for each month
that it touches, within the time span of the captures. So a capture meets the few intervals of its own month,
and the captures of a much-used host are joined as many small keys, which Spark can also split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"

#: No valid host name is longer.
MAX_HOST = 253


def url_rules(url: Column) -> Column:
    """Rules that would cover a URL: ``host/path`` without port and query, the host, and each domain above it."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    exact = F.concat(host, F.regexp_extract(url, PATH, 1))
    return F.when(F.length(host).between(1, MAX_HOST), F.array_distinct(F.concat(F.array(exact), domains))).otherwise(
        F.array().cast("array<string>"))


def validity(entries: DataFrame) -> DataFrame:
    """(rule, category, valid_from, valid_to) from dated entries; an open interval has a null end.

    Entries of one rule and category at the same moment count once, and a removal wins over an addition.
    Capitals in a rule's host make no difference.
    """
    host = F.substring_index("rule", "/", 1)
    rule = F.concat(F.lower(host), F.substr("rule", F.length(host) + 1)).alias("rule")
    moments = entries.where("rule IS NOT NULL AND at IS NOT NULL").select(rule, "category", "action", "at").groupBy("rule", "category", "at").agg(
        F.min(F.col("action") == "add").alias("added"))
    by_time = Window.partitionBy("rule", "category").orderBy("at")
    return moments.withColumn("valid_to", F.lead("at").over(by_time)).where("added").select(
        "rule", "category", F.col("at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: page_id, fetched_at, and the ``categories`` it was listed under at fetch time.

    ``captures`` has page_id, url and fetched_at; ``entries`` has rule, category, action (``add`` or
    ``remove``) and at. Categories are distinct, sorted and joined by commas, and ``listed`` tells if there are
    any. Captures without a valid URL or fetch time are never listed. Captures equal in all three columns
    give one row, and other columns are ignored.
    """
    pages = captures.select("page_id", "url", "fetched_at").distinct()
    first, last = pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    def month(time):
        return F.trunc(time, "month")

    begin = F.greatest("valid_from", F.lit(first))
    end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    valid = validity(entries).where(begin <= end).select(
        "*", F.explode(F.sequence(month(begin), month(end), F.expr("interval 1 month"))).alias("month"))
    asked = pages.select("*", F.explode(url_rules(F.col("url"))).alias("rule"), month("fetched_at").alias("month"))
    active = asked.join(valid, ["rule", "month"]).where(
        "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    key = ["page_id", "url", "fetched_at"]
    found = active.select(*key, F.coalesce("category", F.lit("other")).alias("category")).groupBy(*key).agg(
        F.array_join(F.sort_array(F.collect_set("category")), ",").alias("categories")).toDF("p", "u", "f", "categories")
    same = F.col("page_id").eqNullSafe(F.col("p")) & (F.col("url") == F.col("u")) & (F.col("fetched_at") == F.col("f"))
    return pages.join(found, same, "left").select(
        "page_id", "fetched_at", F.coalesce("categories", F.lit("")).alias("categories"), F.col("categories").isNotNull().alias("listed"))
