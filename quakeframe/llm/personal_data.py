"""Find and mask personal data with built-in functions only.

Four kinds are found by their form: email addresses, IP addresses, payment cards (with a valid check
digit) and phone numbers. They then serve as seeds for a bootstrapped search for identifiers of other
forms. The words before a seed are a lexical pattern. Patterns and the identifier-like strings after
them form a graph: a pattern is trusted as far as the strings it leads to are personal data, and a
string is believed as far as its patterns are trusted. After a few rounds, whatever follows a highly
trusted pattern is reported as well (kind ``id``).

The regular expressions use possessive loops and look-behinds, so they read long texts without
blanks in linear time and find what the plain forms would find. Places are added up in parts, so the time
also grows in proportion where a long text holds little but numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.session import materialize

LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # a shorter run of digits holds no card number
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FOUND_KIND = "id"

#: Strings of at least five characters, two of them digits: what could be an identifier.
IDENTIFIER = r"(?<!\S)(?=[^\s0-9]*+[0-9][^\s0-9]*+[0-9])\S{5,}+"

#: The graph is scored in so many rounds; a pattern then needs this trust and so many different seeds.
ROUNDS = 3
MIN_TRUST = 0.8
MIN_SEEDS = 5

#: The words before a hit are looked for within so many characters, and not beyond the hit before it.
CONTEXT_CHARS = 80

#: Long arrays and texts are worked through in parts of this size.
PART = 1024

SPAN = "struct<kind:string,start:int,end:int,value:string,context:array<string>>"


def _contexts(before: Column) -> Column:
    """The last word and the last two words of ``before``, in lower case."""
    tail = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    one, two = F.regexp_extract(tail, r"(\S+)\s*$", 1), F.regexp_extract(tail, r"(\S+\s+\S+)\s*$", 1)
    return F.filter(F.array(one, F.regexp_replace(two, r"\s+", " ")), lambda c: c != "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers, 0 merged with all numbers before it."""
    def scan(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("now"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(part, start, lambda state, x: F.struct(
            merge(state["now"], x).alias("now"), F.concat(state["seen"], F.array(state["now"])).alias("seen")), lambda s: s["seen"])

    def scan_parts(parts: Column) -> Column:
        firsts = scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: merge(a, b))), F.lit(0))
        return F.flatten(F.zip_with(parts, firsts, scan))

    return bound(values, lambda v: bound(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(PART)), lambda i: F.slice(v, i, F.lit(PART))), scan_parts))


def located(text: Column, hits: Column, pattern: str, kind: str) -> Column:
    """The regular expression's ``hits`` in ``text`` with their places in code points."""
    def span(pair: Column, before: Column) -> Column:
        start = before + F.length(pair["gap"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["hit"])).alias("end"),
                        pair["hit"].alias("value"), _contexts(pair["gap"]).alias("context"))

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["hit"]))
        return F.zip_with(pairs, running(sizes, add), span)

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.when(F.size(hits) > 0, bound(pairs, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit_fits(value: Column) -> Column:
    backwards = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _check_digit_fits(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _valid(kind: str) -> Column:
    return F.filter(f"{kind}_spans", lambda s: VALID[kind](s["value"]))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def searched(rows: DataFrame) -> DataFrame:
    """Add ``base``, the spans of the four kinds in ``text`` by kind and place, and ``others``, what could be an identifier."""
    text, forms = F.col("text"), PATTERNS | {FOUND_KIND: IDENTIFIER}
    hits = rows.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{k}_hits") for k, p in forms.items()])
    spans = hits.select(*rows.columns, *[located(text, F.col(f"{k}_hits"), p, k).alias(f"{k}_spans") for k, p in forms.items()])
    return spans.select(*rows.columns, F.concat(*[_valid(k) for k in PATTERNS]).alias("base"), F.col(f"{FOUND_KIND}_spans").alias("others"))


def _keyed(documents: DataFrame) -> DataFrame:
    """(doc_id, text, key): equal rows share a key, and get the same spans."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select("doc_id", text).withColumn("key", F.xxhash64("doc_id", "text"))


def trusted_patterns(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern): contexts that nearly always lead to personal data.

    ``links`` has pattern, value and seed, one row per pair. Seeds are certain; the belief in another
    string is the mean trust of its patterns, and a pattern's trust the mean belief of its strings,
    with one doubtful string added so that rare patterns start low.
    """
    scored = links.withColumn("belief", F.col("seed").cast("double"))
    for last in [False] * (rounds - 1) + [True]:
        trust = scored.groupBy("pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.sum(F.col("seed").cast("int")).alias("seeds"))
        if last:
            return trust.where((F.col("trust") >= MIN_TRUST) & (F.col("seeds") >= MIN_SEEDS)).select("pattern")
        belief = links.where("NOT seed").join(trust, "pattern").groupBy("value").agg(F.avg("trust").alias("mean"))
        scored = links.join(belief, "value", "left").withColumn(
            "belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("mean", F.lit(0.0))))


def context_spans(found: DataFrame) -> DataFrame:
    """(key, found): of the ``others``, those after trusted patterns that share no character with a span in ``base``."""
    spans = found.select("key", F.explode(F.concat("base", "others")).alias("s")).select(
        "key", "s.start", "s.end", "s.value", "s.context", (F.col("s.kind") != FOUND_KIND).alias("seed")).distinct()
    text = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.max(F.when(F.col("seed"), F.col("end"))).over(text.orderBy("start", F.desc("seed")))
    next_seed = F.min(F.when(F.col("seed"), F.col("start"))).over(text.orderBy(F.desc("start")))
    free = spans.select("*", F.coalesce(covered > F.col("start"), F.lit(False)).alias("after"),
                        F.coalesce(next_seed < F.col("end"), F.lit(False)).alias("before")).where("seed OR NOT (after OR before)")
    seen = materialize(free.select("key", "start", F.rtrim("value", F.lit(".,;:!?)")).alias("value"), "seed",
                                   F.explode("context").alias("pattern")), "contexts")
    links = materialize(seen.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-links")
    trusted = seen.where("NOT seed").join(trusted_patterns(links), "pattern").select("key", "start", "value").distinct()
    span = F.struct(F.lit(FOUND_KIND).alias("kind"), "start", (F.col("start") + F.length("value")).alias("end"))
    return materialize(trusted.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("found")), "found")


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, a count per kind, a digest of the base spans, and all ``spans``.

    Spans are ``kind:start:end`` in code points, by kind and place. A null text counts as empty, repeated
    rows come back as often as they occur, and other columns are ignored.
    """
    rows = materialize(searched(_keyed(documents)).drop("text"), "personal-data")
    joined = rows.select("doc_id", "key", _places(F.col("base")).alias("base")).join(context_spans(rows), "key", "left")
    everything = F.concat("base", F.coalesce("found", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return joined.select("doc_id", *map(_count, PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                         _listed(everything).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, such as ``<EMAIL>``.

    ``n_chars``, if there, is counted anew. Null texts stay null; all other columns stay as they are.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(searched(rows.withColumn("key", F.xxhash64("doc_id", "text"))), "personal-data")
    spans = F.array_sort(F.concat(_places(F.col("base")), F.coalesce("found", F.array().cast(
        "array<struct<kind:string,start:int,end:int>>"))), lambda a, b: a["start"] - b["start"])

    def uncovered(ordered: Column) -> Column:
        """The spans that reach beyond all spans before them, and where these end."""
        kept = F.zip_with(ordered, running(F.transform(ordered, lambda s: s["end"]), F.greatest), lambda s, upto: F.when(
            s["end"] > upto, F.struct(upto.alias("upto"), F.greatest(s["start"], upto).alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.filter(kept, lambda s: s.isNotNull())

    def masked(text: Column, cuts: Column) -> Column:
        def between(parts: Column, start: Column, end: Column) -> Column:
            first = F.floor(start / PART).cast("int")
            near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1), "")
            return F.substring(near, start - first * PART + 1, end - start)

        return bound(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)), lambda parts: F.concat(
            F.array_join(F.transform(cuts, lambda c: F.concat(
                between(parts, c["upto"], c["start"]), F.lit("<"), F.upper(c["kind"]), F.lit(">"))), ""),
            between(parts, F.element_at(cuts, -1)["end"], F.length(text))))

    cuts = found.join(context_spans(found), "key", "left").select("row", "text", bound(spans, uncovered).alias("cuts"))
    changed = F.when(F.size("cuts") > 0, bound(F.col("cuts"), lambda c: masked(F.col("text"), c))).otherwise(F.col("row.text"))
    out = cuts.select("row", changed.alias("masked"))
    return out.select(*[
        F.col("masked").alias(c) if c == "text" else
        F.length("masked").cast(documents.schema[c].dataType).alias(c) if c == "n_chars" else F.col("row")[c].alias(c)
        for c in documents.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(corpus(spark, tables_dir, "documents"))
