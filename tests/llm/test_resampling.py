"""Importance scores against a plain count of word runs, over small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

from quakeframe.llm import resampling

SCHEMA = "doc_id long, text string, rank long, weight string"


def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(texts, target, percent):
    s, t = (Counter(b for x in rows for b in _features(x)[1]) for rows in (texts.values(), target))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    out = {}
    for i, text in texts.items():
        n_words, buckets = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words]
    order = sorted((i for i in out if out[i][4] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[:percent * len(order) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row[:4]) for i, row in out.items()}


def test_scores_equal_a_plain_count(spark, monkeypatch):
    texts = {i: " ".join(f"w{k * k * (i % 37 + 1) % 91}" for k in range(i % 60)) for i in range(300)}
    texts |= {900: None, 901: "", 902: "?! \n", 903: "Ä-ö É K 中文 " * 30, 904: "x" * 50_000, 905: "One, TWO three " * 9_000}
    target = ["w1 w4 w9 w16", "one two", None, "w1 w4 w9"]
    rows = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    expected = _expected(texts, target, 30)
    for known in (20_000, 5):
        monkeypatch.setattr(resampling, "KNOWN_WORDS", known)
        monkeypatch.setattr(resampling, "KNOWN_PAIRS", known)
        found = resampling.resample(rows, wanted, percent=30)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == expected


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "some words " * 15
    rows = spark.createDataFrame([(1, text, 1, "x")] * 5 + [(None, text, 1, "x"), (2, text, 1, "x")], SCHEMA)
    found = resampling.resample(rows, rows.select("text"), percent=100).collect()
    assert len(found) == 7 and sorted(r["rank"] for r in found) == list(range(1, 8))
    assert resampling.resample(rows.limit(0), rows).count() == 0
    assert {r["rank"] for r in resampling.resample(rows, rows.limit(0), percent=0).collect()} == {None}


def test_frequent_entries_survive_trimming():
    counts = Counter()
    for i in range(1000):
        counts.update(["often"] if i % 4 == 0 else [f"rare {i}"])
        counts = resampling.trimmed(counts, 5)
    assert "often" in counts and len(counts) <= 5
