"""Language identification with error-correcting output codes.

Each language has a codeword of a few bits. One binary classifier per bit, a logistic regression over
the text's byte n-grams, predicts that bit, so several classifiers must fail before a text comes
out as another language. Decoding compares the outputs with every codeword: a bit's loss counts by how
well its classifier did on labelled texts, and the codeword with the smallest weighted loss wins. A
text is flagged as ambiguous when the runner-up is about as close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus

#: n-grams are hashed into so many counters.
FEATURES = 1 << 12

#: The classifiers are fitted on about so many labelled texts in all, spread evenly over the languages.
FIT_TEXTS = 3000

#: A text is ambiguous if the best language is less likely than this.
CLEAR_SCORE = 0.6

#: Texts whose n-gram counters are in memory at once.
TEXTS_AT_ONCE = 256

UNDETERMINED = "und"


def ngram_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte bigrams and trigrams of the whole lower-cased text."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    two = b[:-1] * np.uint32(257) + b[1:]
    three = two[:-1] * np.uint32(263) + b[2:]
    hashed = (np.concatenate([two, three]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount(hashed, minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """``n`` distinct codewords of +1 and -1 that differ in many bits; every bit splits the languages."""
    if n == 1:
        return np.ones((1, 1), dtype=np.float32)
    bits = max(7, 4 * int(np.ceil(np.log2(n))) + 3)
    rng, best, best_gap = np.random.default_rng(7), None, 0
    for _ in range(500):
        code = rng.choice(np.array([-1, 1], dtype=np.float32), size=(n, bits))
        if (np.abs(code.sum(axis=0)) == n).any():
            continue
        gap = int(((bits - code @ code.T) / 2 + bits * np.eye(n)).min())
        if gap > best_gap:
            best, best_gap = code, gap
    return best if best is not None else 1 - 2 * np.eye(n, dtype=np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its probability among the codewords."""
        margins = features @ self.weights + self.bias
        loss = np.stack([np.logaddexp(0, -margins * word) @ self.trust for word in self.code], axis=1)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), likely.max(axis=1) / likely.sum(axis=1)


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 40.0) -> LanguageModel:
    """Fit one logistic regression per bit by gradient descent with momentum."""
    languages = sorted(set(labels.tolist()))
    code = codewords(len(languages))
    target = code[np.searchsorted(languages, labels)]
    weights, bias = np.zeros((features.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    step_w, step_b = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        pull = target / (1 + np.exp(np.clip(target * (features @ weights + bias), -30, 30))) / len(features)
        step_w = 0.9 * step_w + rate * (features.T @ pull - 1e-5 * weights)
        step_b = 0.9 * step_b + pull.sum(axis=0)
        weights, bias = weights + step_w, bias + step_b
    right = (np.sign(features @ weights + bias) == target).mean(axis=0)
    trust = np.log((right + 0.01) / (1.01 - right)).clip(0.05)
    return LanguageModel(languages, code, weights, bias, (trust / trust.mean()).astype(np.float32))


def fit_languages(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageModel | None:
    """Fit on a sample of ``labelled`` (doc_id, text, lang) of about ``fit_texts`` whole texts; None without labels."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text RLIKE '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(fit_texts / len(counts) / n)).otherwise(share)
    picked = usable.where(F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [ngram_features(t).tobytes() for t in batch["text"]]})

    rows = picked.select("lang", "text").mapInPandas(extract, "lang string, x binary").limit(2 * fit_texts).collect()
    if not rows:
        rows = usable.select("lang", "text").limit(fit_texts).mapInPandas(extract, "lang string, x binary").collect()
    rows.sort()
    return fit(np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), np.array([r["lang"] for r in rows]))


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``documents`` from ``text`` alone.

    A null text or one without letters is ``und`` with score 0, and so is every text without a model.
    The three columns replace input columns of the same names.
    """
    schema = "lang_pred string, score double, ambiguous boolean"

    @F.pandas_udf(schema)
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if model and t is not None and any(map(str.isalpha, t))]
        for start in range(0, len(known), TEXTS_AT_ONCE):
            part = known[start:start + TEXTS_AT_ONCE]
            at, p = model.decode(np.stack([ngram_features(texts.iloc[i]) for i in part]))
            names[part], scores[part] = np.array(model.languages, dtype=object)[at], p
        return pd.DataFrame({"lang_pred": names, "score": scores.clip(0, 1), "ambiguous": scores < CLEAR_SCORE})

    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "ambiguous")]
    row, found = F.struct(*kept).alias("row"), predict("text").alias("found")
    return documents.select(row, found).select("row.*", "found.*")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out quarter."""
    documents = corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out()))
    return identify(documents.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
