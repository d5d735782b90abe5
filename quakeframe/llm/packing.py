"""Pack token sequences into training sequences of a fixed capacity with little padding.

A text longer than the capacity is cut; its first piece takes the odd length. How well pieces fit
together depends only on their lengths, and there are at most ``capacity`` of these. So the plan is
made for the whole corpus at once from the number of pieces of each length, whatever its size:

1. Large pieces, over a third of the capacity: at most two fit into one sequence. From the longest
   down, each is matched with the longest other large piece that still fits.
2. Smaller pieces, from the longest down, go where they leave the smallest gap (best fit), and open
   a new sequence only where no gap takes them.

Sequences with equal contents are planned as one group with a count, which keeps the plan small.
Spark then numbers the pieces of each length, and a piece's number is its place in the plan. The
numbering is done in blocks by hash, so a length that a third of all texts share is no hot key.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.llm.tokens import TextEncoder, default_tokenizer
from quakeframe.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Pieces that one task numbers, at most about twice as many.
BLOCK_PIECES = 100_000
MIN_BLOCKS = 64


def cut_points(n_tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a text begin: only the first may be shorter than the capacity."""
    if n_tokens <= capacity:
        return [0]
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """One row per piece of each text's token ids followed by ``end_id``; a null text counts as empty."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = TextEncoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text or "") + end
                starts = cut_points(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def _put(gaps: list[int], groups: dict[int, list], gap: int, count: int, contents: tuple) -> None:
    if gap not in groups:
        groups[gap] = []
        insort(gaps, gap)
    groups[gap].append((count, contents))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple]]:
    """Groups of equal sequences: (how many, ((length, copies), ...)) for ``counts`` pieces per length."""
    left = {n: c for n, c in counts.items() if c > 0}
    large = sorted(n for n in left if 3 * n > capacity)
    gaps: list[int] = []
    groups: dict[int, list] = {}
    while large:
        a = large[-1]
        k = bisect_left(large, capacity - a + 1) - 1
        if k >= 0 and large[k] == a and left[a] == 1:
            k -= 1  # a single piece cannot be its own partner
        b = large[k] if k >= 0 else None
        if b is None:
            n, contents = left[a], ((a, 1),)
        elif a == b:
            n, contents = left[a] // 2, ((a, 2),)
        else:
            n, contents = min(left[a], left[b]), ((a, 1), (b, 1))
        for length, copies in contents:
            left[length] -= n * copies
            if not left[length]:
                large.remove(length)
        _put(gaps, groups, capacity - sum(x * c for x, c in contents), n, contents)
    for length in sorted((n for n in left if left[n] and 3 * n <= capacity), reverse=True):
        n = left[length]
        while n:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                copies = capacity // length
                full, rest = divmod(n, copies)
                if full:
                    _put(gaps, groups, capacity - copies * length, full, ((length, copies),))
                if rest:
                    _put(gaps, groups, capacity - rest * length, 1, ((length, rest),))
                break
            gap = gaps[k]
            count, contents = groups[gap].pop()
            if not groups[gap]:
                del groups[gap], gaps[k]
            # The tightest gap stays the tightest one as it fills, so it takes all copies that fit.
            copies = min(gap // length, n)
            used = min(count, n // copies)
            _put(gaps, groups, gap - copies * length, used, (*contents, (length, copies)))
            if count > used:
                _put(gaps, groups, gap, count - used, contents)
            n -= used * copies
    return [group for gap in gaps for group in groups[gap]]


def slots(plan: list[tuple[int, tuple]]) -> pd.DataFrame:
    """Runs of places by length: from number ``rank`` on, ``copies`` pieces to a sequence from ``offset``."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, contents in plan:
        offset = 0
        for length, copies in contents:
            rows.append((length, taken.get(length, 0), sequence, offset, copies))
            taken[length] = taken.get(length, 0) + count * copies
            offset += length * copies
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset", "copies"]).sort_values(
        ["length", "rank"], ignore_index=True)


def numbered(pieces: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``rank``: 0, 1, ... among the pieces of equal length, which are told apart by their ``row``."""
    keyed = pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)))
    sizes = keyed.groupBy("length", "block").count()
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "block").orderBy("row")
    return keyed.withColumn("n", F.row_number().over(order) - 1).join(offsets, ["length", "block"]).withColumn(
        "rank", F.col("before") + F.col("n")).drop("block", "n", "before")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored rows with a ``length`` of at most ``capacity`` and a unique ``row``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = slots(plan_sequences(counts, capacity))
    n_blocks = max(MIN_BLOCKS, sum(counts.values()) // BLOCK_PIECES)
    lengths, ranks = plan["length"].to_numpy("int64"), plan["rank"].to_numpy("int64")
    first = {n: i for i, n in reversed(list(enumerate(lengths.tolist())))}
    last = {n: i + 1 for i, n in enumerate(lengths.tolist())}
    sequence, offset, copies = (plan[c].to_numpy("int64") for c in ("sequence", "offset", "copies"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(n), dtype="int64")
        for x in np.unique(n).tolist():
            rows, a = n == x, first[x]
            at[rows] = a + np.searchsorted(ranks[a:last[x]], r[rows], side="right") - 1
        nth = r - ranks[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // copies[at],
                             "offset": offset[at] + nth % copies[at] * n})

    placed = numbered(pieces, n_blocks).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack all texts of ``documents`` (``doc_id``, ``text``).

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece. A
    null or empty text is one piece holding only the end token. Rows that repeat a document are
    packed as often as they occur. Other columns are ignored, and an empty table gives no rows.
    """
    pieces = token_pieces(documents, tokenizer or default_tokenizer(), capacity)
    # Stored with the pieces, the number spreads repeated rows over many tasks and stays the same if a task runs again.
    return pack_pieces(materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces"), capacity).drop("row")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(corpus(spark, tables_dir, "documents"))
