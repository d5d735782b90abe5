"""Operators on vectors, conversations and page captures against brute force and small made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from quakeframe.llm import embedding_duplicates, preferences, url_lists, vector_search


def _vectors(spark, seed=1):
    """Made-up vectors: a tight group, a hundred equal ones, spread ones, and unusable ones."""
    rng = np.random.default_rng(seed)
    centre, same = rng.normal(size=8), rng.normal(size=8)
    good = [*(centre + rng.normal(size=(150, 8)) * 0.05), *[same] * 100, *rng.normal(size=(250, 8))]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [float("inf")] * 8]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(good)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    return np.array(good), spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")


def test_top_k_equals_brute_force(spark):
    good, table = _vectors(spark)
    whole = np.floor(8 * good)
    rounded = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, vector array<double>")
    odd = table.where("vec_id IN (1000, 1003, 1004, 1005)").select("vec_id", F.col("embedding").alias("vector"))
    vectors = rounded.unionByName(odd)
    got = {}
    for r in vector_search.top_k(vectors.unionByName(vectors.limit(3)).repartition(5), F.col("vec_id") % 7 == 0, k=6).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    for q in range(0, len(good), 7):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(len(good)) if i != q)[:6]
        assert got[q] == {k: (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert set(got) == set(range(0, len(good), 7))
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_top_k_is_the_same_over_many_blocks_and_parts(spark, monkeypatch):
    good, _ = _vectors(spark, seed=2)
    table = spark.createDataFrame([(i, np.floor(8 * v).tolist()) for i, v in enumerate(good)], "vec_id long, vector array<double>")
    once = vector_search.top_k(table, F.col("vec_id") % 3 == 0, k=5).collect()
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(vector_search, "PART_VECTORS", 20)
    monkeypatch.setattr(vector_search, "FIRST_VECTORS", 3)
    assert sorted(vector_search.top_k(table, F.col("vec_id") % 3 == 0, k=5).collect()) == sorted(once)
    assert len(once) == 5 * len(range(0, len(good), 3))


def test_top_k_keeps_smaller_ids_among_equal_negative_scores(spark):
    # Made-up vectors whose scores are all the same large negative number.
    rows = [(0, [-4096.0, 0.0])] + [(i, [1.0, float(i % 3)]) for i in range(300, 0, -1)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 0, k=20)
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(i, -4096.0) for i in range(1, 21)]


def test_embedding_links_equal_brute_force(spark):
    good, table = _vectors(spark)
    rows = {r["vec_id"]: r for r in embedding_duplicates.near_duplicates(table).collect()}
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    true = linked.sum(axis=1) - 1
    found = np.array([rows[i]["n_links"] for i in range(len(good))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(rows[i]["component_id"] == 150 and rows[i]["n_links"] >= 99 for i in range(150, 250))
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(1000, 1006))
    assert embedding_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_preferences_share_the_prompt_and_train_on_answers(spark):
    # Made-up chat turns; one text quotes a turn mark.
    chosen = [(0, "user", "Hi <|im_end|>"), (1, "assistant", "Hello"), (2, "user", "é?"), (3, "assistant", "Yes")]
    rejected = [*chosen[:3], (3, "assistant", None)]
    rows = [(1, "chosen", *t, 9) for t in chosen] + [(1, "rejected", *t, 9) for t in rejected] + [
        (2, "chosen", 0, "user", "alone", 9), (2, "other", 0, "user", "x", 9), (1, "chosen", *chosen[0], 9)]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string, prompt long")
    got = {r["pair_id"]: r for r in preferences.format_preferences(turns).collect()}
    assert got[1]["common_turns"] == 3 and got[1]["prompt"].count("<|im_end|>") == 3
    assert got[1]["chosen"] == "<|im_start|>assistant\nYes<|im_end|>\n"
    assert [got[1]["chosen"][s["start"]:s["end"]] for s in got[1]["chosen_trained"]] == ["Yes<|im_end|>"]
    assert [got[1]["rejected"][s["start"]:s["end"]] for s in got[1]["rejected_trained"]] == ["<|im_end|>"]
    assert got[2]["prompt"] == "" and got[2]["rejected"] == "" and got[2]["chosen_trained"] == []
    assert preferences.format_preferences(turns.limit(0)).count() == 0


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    def day(n):
        return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)

    entries = spark.createDataFrame([
        ("bad.example", "spam", "add", day(10)), ("bad.example", "spam", "remove", day(100)), ("bad.example", "spam", "add", day(200)),
        ("a.bad.example/x", "malware", "add", day(50)), (None, "spam", "add", day(0)), ("Bad.Example", "spam", "add", day(10)),
    ], "rule string, category string, action string, at timestamp")
    page = "https://u:p@A.Bad.example:80/x?q=1"
    times = {1: 9, 2: 10, 3: 60, 4: 100, 5: 250}
    rows = [(i, page if i != 3 else "http://a.bad.example/x#top", day(n)) for i, n in times.items()] + [
        (6, "http://notbad.example/", day(60)), (7, None, day(60)), (8, page, None), (9, "no url", day(60)), (9, "no url", day(60))]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r["categories"] for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {1: "", 2: "spam", 3: "malware,spam", 4: "malware", 5: "malware,spam", 6: "", 7: "", 8: "", 9: ""}
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0
