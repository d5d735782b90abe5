"""Find licence notices in whole texts with a positional index of their words.

Three phrases are always reported where their words stand next to each other. Beyond them, texts are
compared with known notices, short names and longer passages. Each notice is indexed by its words that are rarest among
all notices, with their positions. Every such word of a text points to the places where notices would begin. A notice is
considered where enough of its rare words point to the same place, and reported if its key phrase follows from there. So a
long notice isn't taken for granted because of its key phrase alone, and no label depends on what other texts hold.
Only built-in functions are used, and texts are read where they lie.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus

#: Runs of letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases reported wherever they occur, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: (label, words of the notice, key phrase that must be in it).
NOTICES = [
    ("apache-2.0", "apache license", "apache license"),
    ("mit", "mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("gpl", "gnu general public license", "gnu general public license"),
    ("lgpl", "lesser general public license", "lesser general public license"),
    ("agpl", "affero general public license", "affero general public license"),
    ("mpl-2.0", "mozilla public license", "mozilla public license"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("public-domain", "public domain", "public domain"),
]

#: Each notice is indexed by so many of its words, and this many of them (or all, if fewer) must stand in place.
RARE_WORDS = 4
WORDS_IN_PLACE = 2


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none.

    Two letters beyond ASCII have ASCII letters in lower case. They are replaced first, so that
    they match no phrase.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("é")), F.lit("İ"), F.lit("é"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Positions in ``words`` where the phrase begins."""
    first, *rest = phrase.split()

    def start(word: Column, i: Column) -> Column:
        here = word == first
        for k, w in enumerate(rest, 1):
            here = here & (F.get(words, i + k) == w)
        return F.when(here, i)

    all_there = F.array_contains(words, first)
    for w in rest:
        all_there = all_there & F.array_contains(words, w)
    found = F.filter(F.transform(words, start), lambda i: i.isNotNull())
    return F.when(all_there, found).otherwise(F.array().cast("array<int>"))


def rare_words(notices: list[tuple[str, str, str]]) -> list[list[tuple[int, str]]]:
    """(position, word) of each notice's rarest words: those in the fewest notices, and of these the longest."""
    found_in = Counter(w for _, notice, _ in notices for w in set(notice.split()))
    return [sorted(enumerate(notice.split()), key=lambda t: (found_in[t[1]], -len(t[1]), t))[:RARE_WORDS] for _, notice, _ in notices]


def notice_matches(words: Column) -> Column:
    """Notices in a text: array of (label, share of the notice's words that stand in place)."""
    notices, postings = [], {}
    for n, ((label, notice, key), rare) in enumerate(zip(NOTICES, rare_words(NOTICES))):
        for at, word in rare:
            postings.setdefault(word, []).append((n, at))
        notices.append(F.struct(
            F.lit(label).alias("label"), F.array(*map(F.lit, notice.split())).alias("terms"), F.lit(f" {key} ").alias("key"),
            F.array(*[F.struct(F.lit(at).alias("at"), F.lit(word).alias("word")) for at, word in rare]).alias("rare")))
    table, indexed = F.array(*notices), F.array(*map(F.lit, postings))
    index = F.create_map(*[x for word, at in postings.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(i).alias("at")) for n, i in at]))])

    def starts(word: Column, i: Column) -> Column:
        return F.when(F.array_contains(indexed, word), F.transform(F.element_at(index, word), lambda p: F.struct(
            F.get(table, p["notice"]).alias("notice"), (i - p["at"]).alias("start"))))

    def checked(c: Column) -> Column:
        terms, rare = c["notice"]["terms"], c["notice"]["rare"]
        in_place = F.size(F.filter(rare, lambda r: F.get(words, c["start"] + r["at"]) == r["word"]))
        part = F.concat(F.lit(" "), F.array_join(F.slice(words, F.greatest(c["start"], F.lit(0)) + 1, F.size(terms)), " "), F.lit(" "))
        same = F.size(F.filter(F.transform(terms, lambda t, k: F.get(words, c["start"] + k) == t), lambda x: x))
        return F.when((in_place >= F.least(F.size(rare), F.lit(WORDS_IN_PLACE))) & F.contains(part, c["notice"]["key"]),
                      F.struct(c["notice"]["label"].alias("label"), (same / F.size(terms)).alias("share")))

    found = F.flatten(F.filter(F.transform(words, starts), lambda x: x.isNotNull()))
    matches = F.filter(F.transform(found, checked), lambda m: m.isNotNull())
    return F.when(F.arrays_overlap(words, indexed), matches).otherwise(F.array().cast("array<struct<label:string,share:double>>"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, the base phrases' count, first and last place, and labels.

    ``base_labels`` come from the phrases alone and ``labels`` from the notices too; both are distinct, sorted
    and joined by commas. ``score`` is 1 with a phrase, else the share found of the best notice, or 0. Null
    and empty texts have no words. Repeated rows stay, and other columns are ignored.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    starts = {label: phrase_starts(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"),
                         F.struct(*[c.alias(label) for label, c in starts.items()]).alias("base"),
                         notice_matches(F.col("words")).alias("notices"))
    places = F.concat(*[F.col("base")[label] for label in starts])
    base = F.filter(F.array(*[F.when(F.size(F.col("base")[label]) > 0, label) for label in starts]), lambda x: x.isNotNull())
    every = F.array_distinct(F.concat(base, F.transform("notices", lambda m: m["label"])))
    best = F.coalesce(F.array_max(F.transform("notices", lambda m: m["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"), F.array_join(F.sort_array(every), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(best).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(corpus(spark, tables_dir, "documents"))
