"""Draw documents that resemble a target text collection, by importance over hashed word runs.

Every run of one to three words counts in the bucket that its CRC-32 gives. Buckets that are fuller in the target
than in the corpus raise a document's weight. A fixed random term per document then turns the highest
scores into a weighted sample without replacement.

A few words and pairs make up much of any corpus. Their checksums are worked out once and sent to all tasks.
The checksum of a run goes on from that of its beginning, so known words and pairs also shorten the work on longer
runs. All other runs are hashed directly, and each run gets the same bucket either way.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.session import materialize

BUCKETS = 10_000

#: So many words and pairs are worked out beforehand. This bounds memory and changes no result.
KNOWN_WORDS = 20_000
KNOWN_PAIRS = 20_000

#: Bytes of UTF-8 text with letters A-Z in lower case, and blanks for all other ASCII but letters and digits.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(FOLDED).split()


def trimmed(counts: Counter, size: int) -> Counter:
    """At most ``size`` counts, all lowered alike; whatever makes up over 1/size of all that was counted stays."""
    if len(counts) <= size:
        return counts
    cut = heapq.nlargest(size + 1, counts.values())[-1]
    return Counter({k: n - cut for k, n in counts.items() if n > cut})


def frequent_runs(documents: DataFrame) -> tuple[dict, dict]:
    """Checksums of the most frequent words, and of the most frequent pairs of words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, pairs = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                found = words_of(text)
                words.update(found)
                pairs.update(zip(found, found[1:]))
                if len(words) > 4 * KNOWN_WORDS:
                    words = trimmed(words, KNOWN_WORDS)
                if len(pairs) > 4 * KNOWN_PAIRS:
                    pairs = trimmed(pairs, KNOWN_PAIRS)
        rows = [(w, None, n) for w, n in trimmed(words, KNOWN_WORDS).items()]
        rows += [(*p, n) for p, n in trimmed(pairs, KNOWN_PAIRS).items()]
        yield pd.DataFrame(rows, columns=["first", "second", "n"])

    counts = materialize(documents.select("text").mapInPandas(count, "first binary, second binary, n long"), "frequent-runs")
    totals = counts.groupBy("first", "second").agg(F.sum("n").alias("n"))

    def top(rows: DataFrame, size: int) -> list:
        return rows.orderBy(F.desc("n"), "first", "second").limit(size).collect()

    words = {bytes(r["first"]): crc32(r["first"]) for r in top(totals.where("second IS NULL"), KNOWN_WORDS)}
    pairs = {(bytes(r["first"]), bytes(r["second"])): crc32(r["first"] + b" " + r["second"])
             for r in top(totals.where("second IS NOT NULL"), KNOWN_PAIRS)}
    return words, pairs


def run_buckets(words: list[bytes], known_words: dict, known_pairs: dict) -> np.ndarray:
    """The bucket of every run of one, two and three words."""
    next_words = [b" " + w for w in words[1:]]
    ones = [crc32(w) if s is None else s for w, s in zip(words, map(known_words.get, words))]
    twos = [crc32(w, one) if s is None else s
            for w, one, s in zip(next_words, ones, map(known_pairs.get, zip(words, words[1:])))]
    threes = list(map(crc32, next_words[1:], twos))
    return np.array(ones + twos + threes, dtype="int64") % BUCKETS


def bucket_totals(documents: DataFrame, known) -> np.ndarray:
    """How many runs of all texts fall in each bucket; ``known`` is a broadcast of the frequent ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, dtype="int64")
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(run_buckets(words_of(text), *known.value), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": totals})

    totals = np.zeros(BUCKETS, dtype="int64")
    counts = documents.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counts.collect():  # one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in the target and in the corpus, one run added to each bucket."""
    all_target, all_source = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist())], dtype="int64")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ...). Ranges of rows in order are numbered side by side, so none sees the whole table."""
    ranges = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(sizes), "range").select(*rows.columns, (F.col("before") + place).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn, highest scores first; ``rank`` is null
    for all others. Ties go to the smaller doc_id. Null and empty texts have no features and weight 0, repeated rows
    are scored each, and a null doc_id is hashed as an empty one. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    known = sc.broadcast(frequent_runs(documents))
    gains = bucket_gains(bucket_totals(target, known), bucket_totals(documents, known))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            buckets = run_buckets(words, *known.value)
            rows.append((len(words), len(buckets), int(gains[buckets].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    luck = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(documents.select(F.col("doc_id").cast("long"), weigh("text").alias("w")).select(
        "doc_id", "w.*", (F.col("w.weight") + luck).alias("score")), "weights")
    long_enough = scored.where(F.col("n_words") >= min_words)
    n_drawn = percent * long_enough.count() // 100
    ranked = numbered(long_enough, F.desc("score"), F.asc("doc_id"))
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")).cast("long"))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).drop("n_words")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts and draw 5 % of them."""
    return resample(corpus(spark, tables_dir, "documents"), corpus(spark, tables_dir, "benchmark"))
