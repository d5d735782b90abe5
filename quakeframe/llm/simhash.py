"""Near-duplicate texts by SimHash fingerprints, linked exactly within a number of differing bits.

Fingerprints are embedded by counting the set bits of two-bit segments, once from bit 0 and once from bit 1
on, so that neighbouring segments overlap. Written in unary (00, 01, 11), the 32 counts of each fit into one
long again, and the Manhattan distance of two embeddings is the number of bits in which these longs
differ. It never exceeds the number of differing fingerprint bits, so pairs beyond the limit there can be
dropped before the exact check.

The range join cuts the 64 bits into blocks, three more than may differ. Two fingerprints within the limit
agree in at least three whole blocks, so they share a grid cell: a choice of three blocks and the counts
of all segments inside them. Cells are joined by equality, and unrelated fingerprints seldom share one.

Large groups of close copies would give all their pairs in every cell. Therefore each cell's members are
first linked with one of them only. The components of these links are known to belong together. After that,
only members outside the component of their cell's first one are compared with the others, so no link
between groups is lost.

Every table here grows with the texts, so all joins are merge joins and none is broadcast by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.operators.components import component_roots
from quakeframe.session import materialize

SEED = 42
SEGMENTS = 32
AGREEING_BLOCKS = 3
LOW_BITS = 0x5555555555555555

#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the whole text: the bits set in over half of its shingles' hashes; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprints(text: F.Column | str, shingle_words: int) -> F.Column:
    """Each text's fingerprint as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64).view(np.int64))

    return hashed(text)


def segment_counts(fp: F.Column) -> F.Column:
    """Set bits of each two-bit segment in unary: the same long with every segment's bits sorted."""
    low = F.lit(LOW_BITS)
    odd = F.shiftrightunsigned(fp, 1).bitwiseAND(low)
    even = fp.bitwiseAND(low)
    return F.shiftleft(odd.bitwiseAND(even), 1).bitwiseOR(odd.bitwiseOR(even))


def shifted(fp: F.Column) -> F.Column:
    """The fingerprint turned by one bit: its segments are those that begin at odd bits."""
    return F.shiftleft(fp, 1).bitwiseOR(F.shiftrightunsigned(fp, 63))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def grid_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, cell): one cell for every choice of blocks in which a fingerprint within ``max_bits`` may agree.

    The choices are exploded as a constant array of bit masks, so that the plan holds the hash once and not
    once for each choice: the driver keeps and compiles every plan.
    """
    n = max_bits + AGREEING_BLOCKS
    edges = [round(i * SEGMENTS / n) for i in range(n + 1)]
    blocks = [((1 << 2 * b) - (1 << 2 * a), (1 << 2 * b) - (1 << 2 * a + 2)) for a, b in zip(edges, edges[1:])]
    choices = F.array(*[F.struct(F.lit(i).alias("number"), F.lit(_signed(sum(m for m, _ in chosen))).cast("long").alias("even"),
                                 F.lit(_signed(sum(m for _, m in chosen))).cast("long").alias("odd"))
                        for i, chosen in enumerate(combinations(blocks, AGREEING_BLOCKS))])
    counted = prints.select("fp", segment_counts(F.col("fp")).alias("even"), segment_counts(shifted(F.col("fp"))).alias("odd"))
    return counted.select("*", F.explode(choices).alias("mask")).select("fp", F.xxhash64(
        "mask.number", F.col("even").bitwiseAND(F.col("mask.even")), F.col("odd").bitwiseAND(F.col("mask.odd"))).alias("cell"))


def _differ(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, component): distinct fingerprints grouped by chains of at most ``max_bits`` differing bits.

    ``component`` is one of the group's fingerprints. Fingerprints without a link are left out.
    """
    cells = grid_cells(prints, max_bits)
    shared = cells.groupBy("cell").agg(F.min("fp").alias("first"), F.max("fp").alias("last")).where("first != last")
    members = materialize(cells.join(shared.select("cell", "first").hint("merge"), "cell"), "cells")

    stars = members.where((F.col("fp") != F.col("first")) & (_differ("fp", "first") <= max_bits))
    parts = component_roots(stars.select(F.col("fp").alias("src"), F.col("first").alias("dst")))
    known = members.join(parts.toDF("fp", "part").hint("merge"), "fp", "left").join(
        parts.toDF("first", "first_part").hint("merge"), "first", "left")
    known = materialize(known.select("cell", "fp", F.coalesce("part", "fp").alias("part"),
                                     F.coalesce("first_part", "first").alias("first_part")), "parts")
    strays = known.where("part != first_part").select("cell", F.col("fp").alias("a"), F.col("part").alias("src"))
    others = known.select("cell", F.col("fp").alias("b"), F.col("part").alias("dst"))
    near = strays.join(others.hint("merge"), "cell").where((F.col("src") != F.col("dst")) & (_differ("a", "b") <= max_bits))
    links = near.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return component_roots(parts.toDF("src", "dst").unionByName(links)).toDF("fp", "component")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest doc_id that can be reached. Texts without words (null, empty, blank) share fingerprint zero
    and are linked like others. Repeated rows come back as often as they occur. Other columns are ignored.
    """
    hashed = materialize(documents.select("doc_id", text_fingerprints("text", shingle_words).alias("fp")), "fingerprints")
    prints = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "prints")
    linked = linked_fingerprints(prints.select("fp"), max_bits)
    smallest = materialize(linked.join(prints.hint("merge"), "fp").groupBy("component").agg(
        F.min("first_doc").alias("component_id")), "smallest")
    groups = linked.join(smallest.hint("merge"), "component").select("fp", "component_id")
    labels = materialize(prints.join(groups.hint("merge"), "fp", "left").select(
        "fp", F.coalesce("component_id", "first_doc").alias("component_id")), "labels")
    return hashed.join(labels.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Exactly one row of each group of near duplicates, with the columns of ``documents``.

    Groups are those of ``near_duplicates``. The row with the smallest doc_id stays; rows without one come last,
    and equal ids are told apart by a hash of the row's content. A document without an id that duplicates
    nothing stays too.
    """
    content = F.xxhash64(*documents.columns)
    rows = materialize(documents.select(
        F.struct(*documents.columns).alias("document"), F.monotonically_increasing_id().alias("row"),
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content.alias("content")).alias("rank"),
        text_fingerprints("text", shingle_words).alias("fp")), "rows")
    prints = materialize(rows.groupBy("fp").agg(F.min(F.struct("rank", "row")).alias("first")), "prints")
    groups = prints.join(linked_fingerprints(prints.select("fp"), max_bits).hint("merge"), "fp", "left")
    kept = groups.groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept.hint("merge"), "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their SimHash group: shingles of four words, at most four differing bits."""
    return near_duplicates(corpus(spark, tables_dir, "documents"))
