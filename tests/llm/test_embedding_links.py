"""Links of made-up vectors across the borders of shards."""

import numpy as np
import pytest

from quakeframe.llm import embedding_duplicates

SCHEMA = "id long, copies long, vector array<double>"


def _at(*degrees):
    return np.stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], axis=1)


def test_a_link_across_shards_counts_for_both_vectors(spark, monkeypatch):
    # The second vector lies in the first one's home shard, but not the other way round.
    monkeypatch.setattr(embedding_duplicates, "fit_centres", lambda *_: _at(-2, -10, 25))
    points = spark.createDataFrame([(i, i + 1, v.tolist()) for i, v in enumerate(_at(0, 15), 1)], SCHEMA)
    found = embedding_duplicates.find_links(points, 0.95, overlap=2).groupBy("id").sum("links").collect()
    assert dict(map(tuple, found)) == {1: 3, 2: 2}


@pytest.mark.parametrize("dense", [0, 200])
def test_missed_pairs_widen_the_search(spark, monkeypatch, dense):
    # A first search that finds only the dense group's links, or none, must not pass.
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(400, 24))
    group = rng.normal(size=24) + rng.normal(size=(dense, 24)) * 0.05
    vectors = [*group, *spread, *(spread[:3] * 2 + 0.01)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    search = embedding_duplicates.find_links

    def narrow(points, min_cosine, overlap, exact):
        links = search(points, min_cosine, overlap, exact)
        return links if exact else links.where(f"id < {dense}")

    monkeypatch.setattr(embedding_duplicates, "find_links", narrow)
    monkeypatch.setattr(embedding_duplicates, "AUDITED", 16)
    rows = {r["vec_id"]: r["n_links"] for r in embedding_duplicates.near_duplicates(table).collect()}
    assert [rows[dense + i] for i in (0, 1, 2, 400, 401, 402, 3)] == [1] * 6 + [0]


@pytest.mark.parametrize("regions", [1024, 3])
@pytest.mark.parametrize("graph", [True, False])
def test_links_are_found_whatever_the_graph_finds(spark, monkeypatch, graph, regions):
    # Many shards and parts, in one or several regions, and a search over the graph that may find nothing.
    if not graph:
        monkeypatch.setattr(embedding_duplicates, "links_in_range", lambda *_: (np.empty(0, int), np.empty(0, int)))
    monkeypatch.setattr(embedding_duplicates, "REGIONS", regions)
    monkeypatch.setattr(embedding_duplicates, "SHARD_VECTORS", 60)
    monkeypatch.setattr(embedding_duplicates, "PART_VECTORS", 50)
    rng = np.random.default_rng(8)
    spread = rng.normal(size=(250, 16))
    vectors = np.concatenate([spread, spread[:120] + rng.normal(size=(120, 16)) * 0.05])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([r["n_links"] for r in embedding_duplicates.near_duplicates(table).orderBy("vec_id").collect()])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 100
