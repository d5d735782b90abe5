"""Which country an earthquake belongs to: one country each, and landed rows filed under the wrong one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.operators.tagging import tag_country
from quakeframe.plans.boxes import BOXES_LOAD_SQL, boxes_load
from quakeframe.plans.catalog import IN_BOX_SQL
from quakeframe.plans.common import boxes, detail
from quakeframe.plans.history import DETAIL_SQL
from quakeframe.plans.refresh import publish_tables
from quakeframe.schemas import DETAIL_COLUMNS
from quakeframe.session import materialize, new_run_dir


def primary_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One country for each landed event, so that figures per country add up to the number of earthquakes.

    A country that the event's place text names comes first (rule 'place'), then the one with the smallest
    box (rule 'box'). ``tags`` counts the countries that the event was landed under.
    """
    rows = detail(spark, tables_dir)
    place = F.lower(F.trim(F.substring_index("location", ",", -1)))
    named = rows.filter("location IS NOT NULL").select("event_id", place.alias("_place")).distinct().withColumn("_named", F.lit(0))
    size = boxes_load(spark, tables_dir).select("country", (F.col("height_deg") * F.col("width_deg")).alias("_size"))
    candidates = rows.select("event_id", "country").distinct().withColumn("_place", F.lower(F.trim("country")))
    ranked = candidates.join(named, ["event_id", "_place"], "left").join(size, "country", "left")
    # A named country's box makes no difference; a country without a box comes last.
    order = F.struct(F.coalesce("_named", F.lit(1)).alias("rule"),
                     F.when(F.col("_named").isNull(), F.coalesce("_size", F.lit(float("inf")))).otherwise(0.0).alias("size"), "country")
    return ranked.groupBy("event_id").agg(F.min(order).alias("best"), F.count("*").alias("tags")).select(
        "event_id", "best.country", F.when(F.col("best.rule") == 0, "place").otherwise("box").alias("rule"), "tags")


def history_retag(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Tag every landed event again by the country boxes, publish the corrected tables and return what changed.

    One row per event's facts and country: 'keep', 'insert' or 'delete'. Events whose point is missing or in no box keep
    the countries that they were landed under.
    """
    landed = materialize(detail(spark, tables_dir).select(*DETAIL_COLUMNS), "landed")
    facts = [c for c in DETAIL_COLUMNS if c != "country"]
    tagged = tag_country(landed.select(F.struct(*facts).alias("facts"), "latitude", "longitude").distinct(), boxes(spark, tables_dir), keep_untagged=True)
    right = tagged.select("facts.*", "country", F.lit(False).alias("landed"))
    both = landed.select(*facts, "country", F.lit(True).alias("landed")).unionByName(right)
    # Rows of equal facts are compared as one group of at most two rows for each country.
    found = both.groupBy(*facts).agg(
        F.collect_set(F.when(F.col("landed"), F.col("country"))).alias("old"), F.collect_set(F.when(~F.col("landed"), F.col("country"))).alias("new"))
    new = F.when(F.size("new") > 0, F.col("new")).otherwise(F.col("old"))
    listed = found.withColumn("new", new).select("*", F.explode(F.array_union("old", "new")).alias("country"))
    change = F.when(~F.array_contains("old", F.col("country")), "insert").when(~F.array_contains("new", F.col("country")), "delete").otherwise("keep")
    changes = materialize(listed.withColumn("change", change).select(*DETAIL_COLUMNS, "change"), "retagged")
    publish_tables(spark, changes.filter("change <> 'delete'").drop("change"), target_dir or new_run_dir(spark, "retag"))
    return changes


# Reference SQL (DuckDB dialect) over landed_events and country_boxes views.
PRIMARY_COUNTRY_SQL = f"""
WITH {DETAIL_SQL}, b AS ({BOXES_LOAD_SQL}), c AS (
  SELECT DISTINCT d.event_id, d.country, EXISTS (SELECT 1 FROM detail p WHERE p.event_id = d.event_id
    AND lower(trim(string_split(p.location, ',')[-1])) = lower(trim(d.country))) AS named FROM detail d)
SELECT event_id, country, CASE WHEN named THEN 'place' ELSE 'box' END AS rule, count(*) OVER (PARTITION BY event_id) AS tags
FROM c LEFT JOIN b USING (country) QUALIFY row_number() OVER (PARTITION BY event_id
  ORDER BY named DESC, CASE WHEN NOT named THEN height_deg * width_deg END NULLS LAST, country) = 1"""
_FACTS = [c for c in DETAIL_COLUMNS if c != "country"]
HISTORY_RETAG_SQL = f"""
WITH {DETAIL_SQL}, f AS (SELECT DISTINCT {", ".join(_FACTS)} FROM detail),
boxed AS (SELECT e.*, b.country FROM f e JOIN country_boxes b ON {IN_BOX_SQL}),
l AS (SELECT {", ".join(_FACTS)}, country, EXISTS (SELECT 1 FROM country_boxes b WHERE {IN_BOX_SQL}) AS has_box FROM detail e),
u AS (SELECT * EXCLUDE (has_box), 1 AS old, CASE WHEN has_box THEN 0 ELSE 1 END AS new FROM l UNION ALL SELECT *, 0, 1 FROM boxed)
SELECT {", ".join(_FACTS)}, country, CASE WHEN max(old) = 0 THEN 'insert' WHEN max(new) = 0 THEN 'delete' ELSE 'keep' END AS change
FROM u GROUP BY ALL"""
