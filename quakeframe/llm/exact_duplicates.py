"""Find equal texts with a minimal perfect hash over the texts that are already loaded.

Texts are compared by their SHA-256 digests. The distinct digests of loaded documents are dealt to shards, and
each shard gets a minimal perfect hash: every digest has a slot of its own, and no slot is empty. A slot holds
the whole digest, where to find the document that stays, and how many copies there are. A new digest is hashed
to its slot and compared with what is there byte by byte. If it differs, no loaded text is equal, and the new
text begins a group of its own.

Copies are counted before anything is shuffled, so a text that a third of all rows repeat is one digest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.session import materialize

#: Distinct digests in a shard, on average at most, and the least number of shards.
SHARD_TEXTS = 10_000
MIN_SHARDS = 64

#: Groups with more than this part of all rows are hot; there are fewer than the number below the line.
HOT_PART = 10_000

#: Stands for a missing document id inside the index: any other document is preferred.
NO_ID = -2**63

GROUPS = "digest binary, doc_id long, row long, copies long"
INDEX = "shard long, levels array<binary>, digests binary, doc_ids binary, rows binary, copies binary"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each digest, given as four numbers; other levels give other places."""
    factors = np.random.default_rng(level).integers(0, 2**63, 4, dtype="uint64") * np.uint64(2) + np.uint64(1)
    mixed = (digests * factors).sum(axis=1, dtype="uint64") >> np.uint64(32)
    return (mixed * np.uint64(size) >> np.uint64(32)).astype("int64")


def perfect_hash(digests: np.ndarray) -> list[bytes]:
    """Bit maps, one per level: a set bit is a place that exactly one of the digests left so far falls on."""
    levels = []
    while len(digests):
        size = 8 * -(-len(digests) // 4)
        place = _places(digests, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        digests = digests[~alone[place]]
    return levels


def slots(digests: np.ndarray, levels: list[bytes]) -> np.ndarray:
    """The slot of each digest, or -1. A digest that was not hashed may get any slot."""
    found, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(bits, "uint8"))
        place = _places(digests[left], level, len(alone))
        sits = alone[place] == 1
        found[left[sits]] = before + np.cumsum(alone, dtype="int64")[place[sits]] - 1
        before, left = before + int(alone.sum()), left[~sits]
    return found


def _numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def build_index(groups: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard of ``groups`` (digest, doc_id, row, copies), to be written and searched later."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        levels = perfect_hash(_numbers(rows["digest"]))
        rows = rows.iloc[np.argsort(slots(_numbers(rows["digest"]), levels))]
        packed = [rows[c].to_numpy("<i8").tobytes() for c in ("doc_id", "row", "copies")]
        return pd.DataFrame([(key[0], levels, b"".join(rows["digest"]), *packed)],
                            columns=["shard", "levels", "digests", "doc_ids", "rows", "copies"])

    return groups.groupBy(_shard(n_shards)).applyInPandas(build, INDEX)


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def merge_groups(groups: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """Groups of the loaded texts in ``index`` and of new ones, each digest once, with the preferred document."""
    def merge(new: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if held.empty:
            return new[["digest", "doc_id", "row", "copies"]]
        shard = held.iloc[0]
        old = {c: np.frombuffer(shard[c], "<i8").copy() for c in ("doc_ids", "rows", "copies")}
        digests = np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)
        asked = _numbers(new["digest"])
        at = slots(asked, list(shard["levels"]))
        member = (at >= 0) & (digests[at] == asked).all(axis=1)
        more, at = new[member], at[member]
        ids, rows = more["doc_id"].to_numpy(), more["row"].to_numpy()
        later = (ids > old["doc_ids"][at]) | (ids == old["doc_ids"][at]) & (rows > old["rows"][at])
        old["copies"][at] += more["copies"].to_numpy()
        old["doc_ids"][at[later]], old["rows"][at[later]] = ids[later], rows[later]
        whole = shard["digests"]
        merged = pd.DataFrame({"digest": [whole[i:i + 32] for i in range(0, len(whole), 32)], "doc_id": old["doc_ids"],
                               "row": old["rows"], "copies": old["copies"]})
        return pd.concat([merged, new.loc[~member, merged.columns]])

    asked = groups.withColumn("shard", _shard(n_shards))
    return asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(merge, GROUPS)


def _grouped(rows: DataFrame) -> DataFrame:
    """One row per digest: the document with the largest id (of equal ids, the last row) and the number of copies."""
    best = F.max(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "row"))
    return rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("copies")).select(
        "digest", "best.doc_id", "best.row", "copies")


def find_equal_texts(documents: DataFrame, loaded: Column) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``loaded`` tells which rows were there before the others; these are indexed, and the others are looked up.
    The result doesn't depend on it. Of equal texts, the document with the largest id stays, one row of it if the
    id is repeated. A null text counts as empty, a null id comes after all others, and other columns are ignored.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    rows = materialize(documents.select(F.col("doc_id").cast("long"), digest, F.coalesce(loaded, F.lit(False)).alias("loaded"))
                       .withColumn("row", F.monotonically_increasing_id()), "digests")
    total = rows.count()
    n_shards = max(MIN_SHARDS, total // SHARD_TEXTS)
    index = materialize(build_index(_grouped(rows.where("loaded")), n_shards), "text-index")
    merged = materialize(merge_groups(_grouped(rows.where("NOT loaded")), index, n_shards), "text-groups")
    groups = merged.select("digest", F.nullif("doc_id", F.lit(NO_ID)).alias("keep_id"), F.col("row").alias("keep_row"),
                           F.col("copies").alias("group_size"))
    # Hot groups are few, whatever the table's size; all others are small enough for a shuffle.
    marked = rows.join(F.broadcast(groups.where(F.col("group_size") * HOT_PART > total)), "digest", "left")
    small = marked.where("keep_row IS NULL").select(*rows.columns).join(groups, "digest")
    return marked.where("keep_row IS NOT NULL").unionByName(small).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in all documents; the lower half of the ids counts as loaded before."""
    documents = corpus(spark, tables_dir, "documents")
    ends = documents.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).first()
    middle = ((ends["first"] or 0) + (ends["last"] or 0)) // 2
    return find_equal_texts(documents, F.col("doc_id") <= middle)
