"""Mix document sources by temperature, without losing documents.

A source with token share ``p`` gets the weight ``p ** exponent`` (normalised). Exponent 1 keeps the
natural shares and 0 treats all sources alike. The exponent is bisected: the flattest mix that repeats
no source more often than ``max_epochs``, or the one closest to the natural shares that reaches
``target_entropy`` (in nats).

The weights are then realised in blocks. A block is one random permutation of a source's documents.
A source with 2.4 epochs gets two whole blocks, and of a third permutation the leading documents, up to
its token budget. ``position`` runs from 0 to 1 through each source's blocks, so reading in its order
has the target weights all the way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.llm.tokens import TextEncoder, default_tokenizer
from quakeframe.session import materialize

#: Exponents tried per pass over the sources; each pass narrows the interval by one more than that.
MIDPOINTS = 15
PASSES = 5

#: A permutation's order is a 63-bit number; its leading bits cut it into ranges whose tokens are summed first.
ORDER_BITS = 63
RANGE_BITS = 12

#: Up to so many sources, their plan (a few numbers each) is broadcast; beyond it, it is a shuffled join.
BROADCAST_SOURCES = 100_000


def count_tokens(text: F.Column | str, tokenizer: str | None = None) -> F.Column:
    """Tokens of each whole text and the end token that follows it."""
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(path)
        for texts in batches:
            yield pd.Series([len(encoder.ids(t or "")) // 4 + 1 for t in texts], dtype="int64")

    return count(text)


def _order(block: F.Column | int) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(block) if isinstance(block, int) else block, F.col("doc_id")), 1)


def _bisect(fits: Callable[[list[float]], list[bool]]) -> float:
    """The smallest exponent from 0 to 1 that fits, if all larger ones do; 1 if none does."""
    low, high = 0.0, 1.0
    if fits([0.0])[0]:
        return 0.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (i + 1) / (MIDPOINTS + 1) for i in range(MIDPOINTS)]
        good = [x for x, ok in zip(tried, fits(tried)) if ok]
        bad = [x for x in tried if not good or x < good[0]]
        low, high = (bad[-1] if bad else low), (good[0] if good else high)
    return high


def mixing_exponent(shares: DataFrame, max_epochs: float | None, target_entropy: float | None) -> float:
    """Bisect the exponent for ``shares`` (column ``p``). The sources are only ever summed by Spark."""
    if target_entropy is not None:
        def reaches(exponents: list[float]) -> list[bool]:
            sums = shares.agg(*[F.sum(F.pow("p", F.lit(a))) for a in exponents],
                              *[F.sum(F.pow("p", F.lit(a)) * F.log("p")) for a in exponents]).first()
            n = len(exponents)
            return [math.log(sums[i]) - a * sums[n + i] / sums[i] < target_entropy for i, a in enumerate(exponents)]

        # Entropy falls as the exponent grows: the last exponent that still reaches the target.
        return 1.0 if not reaches([1.0])[0] else _bisect(reaches)
    low, high = shares.agg(F.min("p"), F.max("p")).first()
    return _bisect(lambda exponents: [(high / low) ** (1 - a) <= max_epochs for a in exponents])


def source_plan(counted: DataFrame, max_epochs: float | None, target_entropy: float | None) -> DataFrame | None:
    """Per source: weight, epochs, whole blocks, and the last place (``cutoff``) used of the block after them."""
    totals = materialize(counted.groupBy("source").agg(F.sum("tokens").alias("total")), "shares")
    everything = totals.agg(F.sum("total")).first()[0]
    if not everything:
        return None
    shares = totals.withColumn("p", F.col("total") / F.lit(everything))
    exponent = mixing_exponent(shares, max_epochs, target_entropy)
    norm, largest = shares.agg(F.sum(F.pow("p", F.lit(exponent))), F.max("p")).first()
    # Epochs relative to the largest source, which is used exactly once: no document is left out.
    plan = shares.select(
        "source", "total", (F.pow("p", F.lit(exponent)) / norm).alias("weight"),
        F.round(F.pow(F.col("p") / largest, F.lit(exponent - 1.0)), 9).alias("epochs"),
    ).withColumn("whole", F.floor("epochs").cast("int")).withColumn(
        "budget", (F.col("epochs") - F.col("whole")) * F.col("total"))
    plan = materialize(plan, "plan")

    # The partial block: sum tokens by range of the order, then look at documents in one range only.
    known = plan.select(F.col("source").alias("s"), "whole", "budget")
    placed = counted.join(known, F.col("source").eqNullSafe(F.col("s"))).where("budget > 0").select(
        "source", "tokens", "budget", _order(F.col("whole")).alias("order")).withColumn(
        "range", F.shiftright("order", ORDER_BITS - RANGE_BITS))
    placed = materialize(placed, "order")
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("source", "range").agg(F.sum("tokens").alias("t"), F.first("budget").alias("budget"))
    edge = ranges.withColumn("before", F.coalesce(F.sum("t").over(so_far), F.lit(0))).where(
        "before <= budget AND before + t > budget").select(
        F.col("source").alias("s"), F.col("range").alias("r"), "before")
    within = Window.partitionBy("source").orderBy("order")
    cut = placed.join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))).withColumn(
        "used", F.col("before") + F.sum("tokens").over(within))
    # Just before the first document that no longer fits.
    cut = cut.where("used > budget").groupBy("source").agg((F.min("order") - 1).alias("cutoff")).withColumnRenamed("source", "s")
    return materialize(plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "weight", "epochs", "whole", F.coalesce("cutoff", F.lit(-1)).alias("cutoff")), "plan")


def mix_sources(documents: DataFrame, max_epochs: float = 4.0, target_entropy: float | None = None,
                tokenizer: str | None = None) -> DataFrame:
    """Repeat documents so that the sources' tokens follow the mix; every document is used at least once.

    Returns the columns of ``documents`` with ``block`` (which permutation) and ``position`` (0 to 1,
    place in the mix); these two replace input columns of the same names. A null source is a source of
    its own. Null and empty texts count one token. Rows with equal ``doc_id`` share their places. An
    empty table gives no rows.
    """
    counted = materialize(documents.select("doc_id", "source", count_tokens("text", tokenizer).alias("tokens")), "tokens")
    plan = source_plan(counted, max_epochs, target_entropy)
    kept = [c for c in documents.columns if c not in ("block", "position")]
    if plan is None:
        return documents.select(*kept, F.lit(0).alias("block"), F.lit(0.0).alias("position"))
    plan = plan.select(F.col("source").alias("s"), "epochs", "whole", "cutoff")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    rows = documents.select("doc_id", "source", F.struct(*kept).alias("row"))
    blocks = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("whole"))).alias("block")).withColumn("order", _order(F.col("block")))
    used = blocks.where((F.col("block") < F.col("whole")) | (F.col("order") <= F.col("cutoff")))
    return used.select("row.*", "block", F.least((F.col("block") + F.col("order") / 2.0**ORDER_BITS) / F.col("epochs"), F.lit(1.0)).alias("position"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: the flattest one that repeats no source more than four times."""
    return mix_sources(corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")).drop("text")
