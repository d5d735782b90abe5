"""Align the tokens of two tokenizers over whole texts.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. The shorter list of ends drives a
galloping search in the longer one: from a likely place, steps of doubling length bracket each end, and a binary search
closes in on it. Ends that both lists hold cut the text into groups. The rank found for an end, less the rank found for
the one before it, is the range of tokens that a token overlaps.

Overlapping tokens are linked. How often each pair of ids is linked in the whole corpus tells which links are regular.
Pairs that make up over a millionth of all links number less than a million, and are sent to all tasks. All other pairs
are joined, and none of these is frequent enough to burden one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.llm.tokens import TextEncoder, default_tokenizer
from quakeframe.session import materialize

PIECES_FILE = "piece_bpe_32k.model"

#: Pairs with more than this part of all links are frequent.
FREQUENT_PART = 1_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


class PieceEncoder:
    """Encodes texts with a SentencePiece model, and knows the bytes of each token."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        self.tokens = [bytes([int(name[3:-1], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), dtype="int64")


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``wanted``, how many of ``ends`` are smaller. Both ascend, and the last end is the largest number."""
    last = len(ends) - 1
    low = np.arange(len(wanted)) * len(ends) // max(len(wanted), 1)
    high, step = low.copy(), 1
    while True:
        below, above = (low > 0) & (ends[low - 1] >= wanted), ends[high] < wanted
        if not (below.any() or above.any()):
            break
        low, high = np.where(below, np.maximum(low - step, 0), low), np.where(above, np.minimum(high + step, last), high)
        step *= 2
    while (open_ := low < high).any():
        middle = (low + high) // 2
        smaller = open_ & (ends[middle] < wanted)
        low, high = np.where(smaller, middle + 1, low), np.where(smaller, high, middle)
    return low


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two lists of token ends with the same last end.

    Returns the last token of each group in either list, and both sides of all links.
    """
    if len(ends_a) > len(ends_b):
        last_b, last_a, link_b, link_a = align(ends_b, ends_a)
        return last_a, last_b, link_a, link_b
    rank = gallop(ends_a, ends_b)
    common = ends_b[rank] == ends_a
    first = np.concatenate([[0], (rank + common)[:-1]])
    overlaps = rank - first + 1
    a = np.repeat(np.arange(len(ends_a)), overlaps)
    b = np.arange(overlaps.sum()) + np.repeat(first - (np.cumsum(overlaps) - overlaps), overlaps)
    return np.flatnonzero(common), rank[common], a, b


def _digits(n: int) -> np.ndarray:
    """The decimal digits of all numbers below ``n``, as rows of bytes with zero bytes in front."""
    width = len(str(n - 1))
    return np.frombuffer(b"".join(str(i).encode().rjust(width, b"\0") for i in range(n)), "uint8").reshape(n, width)


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, digits: np.ndarray) -> bytes:
    """The ids of each group, such as ``a1,a2|b1;a3|b2,b3``."""
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    at_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
    at_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
    rows = np.empty((len(a) + len(b), digits.shape[1] + 1), dtype="uint8")
    rows[at_a, :-1], rows[at_b, :-1] = digits[a], digits[b]
    rows[:, -1] = ord(",")
    rows[at_a[last_a], -1], rows[at_b[last_b], -1] = ord("|"), ord(";")
    return rows.tobytes().translate(None, b"\0")[:-1]


def aligned_texts(documents: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Token counts, a digest of the groups and the linked id pairs of each text, with a number for each row."""
    @F.pandas_udf(ALIGNED)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one, other = TextEncoder(tokenizer), PieceEncoder(pieces)
        tokens_a, tokens_b = one.tokens(), other.tokens
        size_a, size_b = (np.array([len(t) for t in tokens]) for tokens in (tokens_a, tokens_b))
        digits = _digits(max(len(tokens_a), len(tokens_b)))
        for batch in batches:
            rows = []
            for text in batch:
                whole = (" " + (text or "")).encode()
                a, b = (one.plain_ids(" " + text), other.ids(text)) if text else (np.array([]), np.array([]))
                if not text or any(b"".join([tokens[i] for i in ids.tolist()]) != whole for tokens, ids in ((tokens_a, a), (tokens_b, b))):
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                last_a, last_b, link_a, link_b = align(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
                pairs, times = np.unique(a[link_a] << 32 | b[link_b], return_counts=True)
                digest = hashlib.sha256(written_groups(a, b, last_a, last_b, digits)).hexdigest()
                rows.append((len(a), len(b), len(last_a), len(link_a), digest, pairs.astype("<i8").tobytes(), times.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), run("text").alias("a")).select(
        "doc_id", "row", "a.*")


def _unpacked(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the batch, pair and number of links of all pairs."""
    times = np.frombuffer(b"".join(batch["times"]), "<i4").astype("int64")
    return np.repeat(np.arange(len(batch)), batch["times"].str.len() // 4), np.frombuffer(b"".join(batch["pairs"]), "<i8"), times


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): links of each pair in the corpus, and whether no other pair with its second id has more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, pairs, times = _unpacked(batch)
            names, place = np.unique(pairs, return_inverse=True)
            yield pd.DataFrame({"pair": names, "n": np.bincount(place, times, len(names)).astype("int64")})

    counts = materialize(aligned.select("pairs", "times").mapInPandas(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))  # one row per id of the vocabulary at most
    return counts.withColumn("second", second).join(F.broadcast(most), "second").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_scores(aligned: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) of each text that has links."""
    counts = materialize(pair_counts(aligned), "pair-scores")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * FREQUENT_PART > total).orderBy("pair").toPandas()  # under FREQUENT_PART rows
    held = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = held.value
        for batch in batches:
            place, pairs, times = _unpacked(batch)
            rows = batch["row"].to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros((2, len(rows)), dtype="int64")
            np.add.at(sums[0], place[found], times[found] * best[at[found]])
            np.add.at(sums[1], place[found], times[found] * n[at[found]])
            yield pd.DataFrame({"row": rows, "pair": -1, "times": 0, "n_best": sums[0], "count_sum": sums[1]})
            yield pd.DataFrame({"row": rows[place[~found]], "pair": pairs[~found], "times": times[~found], "n_best": 0, "count_sum": 0})

    parts = materialize(aligned.where("n_links > 0").select("row", "pairs", "times").mapInPandas(
        score, "row long, pair long, times long, n_best long, count_sum long"), "link-scores")
    rare = parts.where("pair >= 0").select("row", "pair", "times").join(counts, "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    return parts.where("pair < 0").select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(documents: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``tokenizer`` is a file of byte-level BPE ranks and reads each text with a blank in front; ``pieces`` is a SentencePiece
    model, which adds that blank itself. A group is the least run of tokens of both that covers the same bytes.
    ``n_best`` counts the links whose pair is the most frequent one for its second id, and ``count_sum`` adds up how often
    the pairs of all links are linked in the corpus. Null and empty texts, and texts whose tokens don't give back their
    bytes, have zeros and an empty digest. Repeated rows stay and count each, and other columns are ignored.
    """
    aligned = materialize(aligned_texts(documents, tokenizer or default_tokenizer(), pieces or default_pieces()), "aligned")
    found = aligned.drop("pairs", "times").join(link_scores(aligned), "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tokenizers aligned over all documents."""
    return align_tokenizers(corpus(spark, tables_dir, "documents"))
