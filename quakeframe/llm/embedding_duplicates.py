"""Near-duplicate embeddings through a flat neighbour graph.

Every vector goes to the few clusters with the nearest centres, so the clusters overlap. There is a centre for every so
many vectors. Once there are too many to compare each vector with, they are found in two steps: a vector is compared with
the centres of regions first, and then with those inside its nearest regions. In each cluster (a
shard), vectors are connected with near and with a few random others; robust pruning drops an edge if
an edge already kept leads closer to its target. The shards' adjacency lists are united per vector.

The search for a vector starts at its shard's medoid and walks greedily to the best neighbour. From there, and from
the vector's own edges, it expands over everything within range until nothing new is found. All
cosines are computed in double precision, so no link is below the limit. A sample of vectors is then
compared with all others. If too few of their links were found, the vectors of each shard are compared directly, and
then again with more overlap. At the latest, this ends when every pair was compared.

Equal vectors are searched once and counted as often as they occur. A shard that is too large for a task, such
as one around a third of all vectors, is dealt out in parts, and every pair of parts is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.llm.vector_search import usable
from quakeframe.operators.components import connected_components
from quakeframe.session import materialize

#: There is one centre for every so many vectors. Centres are fitted on a random sample of about so many vectors for each.
SHARD_VECTORS = 1000
FIT_VECTORS = 8
MIN_FIT_VECTORS = 1024

#: With more centres than this, vectors are first dealt out to so many regions, which have their own centres.
REGIONS = 1024

#: Larger shards are dealt out in parts of at most about this size.
PART_VECTORS = 3000

OVERLAP = 3
NEAR, RANDOM, EDGES = 40, 16, 24
PRUNING = 1.2

#: Vectors compared with all others at once, at first and at most, and how many with links must be among them.
AUDITED, MAX_AUDITED = 256, 4096
LINKED_AUDITED = 100
MIN_RECALL = 0.95

#: Pairs of vectors whose cosines are computed at once.
PAIRS_AT_ONCE = 1 << 17


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def fit_centres(points: np.ndarray, n: int, rounds: int = 4) -> np.ndarray:
    """Unit centres of ``n`` clusters by a few rounds of spherical k-means."""
    centres = points[np.random.default_rng(3).choice(len(points), min(n, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def pruned_edges(x: np.ndarray) -> np.ndarray:
    """Robust-pruned neighbours of every row of ``x``; -1 fills up short lists."""
    n = len(x)
    close = x @ x.T
    np.fill_diagonal(close, -np.inf)
    near = min(NEAR, n - 1)
    pool = np.hstack([np.argpartition(-close, near - 1, axis=1)[:, :near] if near else np.empty((n, 0), int),
                      np.random.default_rng(5).integers(0, n, (n, RANDOM))])
    gap = 2 - 2 * np.take_along_axis(close, pool, 1)
    edges = np.full((n, EDGES), -1)
    for k in range(EDGES):
        pick = gap.argmin(axis=1)
        open_ = np.isfinite(gap[np.arange(n), pick])
        if not open_.any():
            break
        target = pool[np.arange(n), pick]
        edges[open_, k] = target[open_]
        to_target = 2 - 2 * close[target[:, None], pool]
        to_target[pool == target[:, None]] = 0
        gap[PRUNING**2 * to_target <= gap] = np.inf
    return edges


def links_in_range(x: np.ndarray, edges: np.ndarray, home: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) with at least ``min_cosine``, found over ``edges`` for the rows in ``home``."""
    medoid = int((x @ x.mean(axis=0)).argmax())
    at = np.full(len(home), medoid)
    score = x[home] @ x[medoid]
    while True:
        around = edges[at]
        scores = np.where(around >= 0, np.einsum("qed,qd->qe", x[around], x[home]), -np.inf)
        best = scores.argmax(axis=1)
        better = scores[np.arange(len(home)), best] > score
        if not better.any():
            break
        at = np.where(better, around[np.arange(len(home)), best], at)
        score = np.where(better, scores[np.arange(len(home)), best], score)
    seen = np.zeros((len(home), len(x)), dtype=bool)
    seen[np.arange(len(home)), home] = True
    open_ = [(np.arange(len(home)), at), (np.repeat(np.arange(len(home)), edges.shape[1]), edges[home].ravel())]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while open_:
        query, row = open_.pop()
        for i in range(0, len(query), PAIRS_AT_ONCE):
            q, r = query[i:i + PAIRS_AT_ONCE], row[i:i + PAIRS_AT_ONCE]
            new = (r >= 0) & ~seen[q, r]
            pair = np.unique(q[new] * len(x) + r[new])
            q, r = pair // len(x), pair % len(x)
            seen[q, r] = True
            near = np.einsum("pd,pd->p", x[home[q]], x[r]) >= min_cosine
            if near.any():
                q, r = q[near], r[near]
                found.append((q, r))
                for j in range(0, len(q), PAIRS_AT_ONCE // EDGES):
                    more = r[j:j + PAIRS_AT_ONCE // EDGES]
                    open_.append((np.repeat(q[j:j + PAIRS_AT_ONCE // EDGES], edges.shape[1]), edges[more].ravel()))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return home[np.concatenate([q for q, _ in found])], np.concatenate([r for _, r in found])


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """First row that each row reaches over the links."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def drawn(n: int, first: int, size: int) -> Column:
    """Whether a vector, one of ``n``, is in a random sample of about ``size``; samples that start further on hold others.

    Only the sample itself reaches the driver, whereas a sorted limit sends as many rows from every partition.
    """
    return F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).between(first, first + size - 1)


def centres_for(n: int) -> int:
    return max(1, -(-n // SHARD_VECTORS))


def split_regions(points: DataFrame, regions: DataFrame, n: int, overlap: int) -> DataFrame:
    """Points (id, copies, vector) with ``shards``, their ``overlap`` nearest ones, given each point's regions.

    Every region gets ``n`` centres. They are fitted on a bounded sample of it, and a large region is compared with them in parts.
    """
    order = Window.partitionBy("region").orderBy(F.xxhash64("id"), "id")
    sample = regions.select("region", "vector", F.row_number().over(order).alias("nth")).where(F.col("nth") <= n * FIT_VECTORS)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        centres = fit_centres(_matrix(group["vector"]), n)
        return pd.DataFrame({"region": group["region"].iloc[0], "centre": range(len(centres)), "at": list(centres)})

    fitted = materialize(sample.groupBy("region").applyInPandas(fit, "region int, centre int, at array<double>"), "centres")
    parts = regions.groupBy("region").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    dealt = regions.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    needed = fitted.join(parts.toDF("region", "n_parts"), "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))

    def compare(group: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return pd.DataFrame({"id": [], "shard": [], "close": []})
        close = _matrix(group["vector"]) @ _matrix(centres["at"]).T
        nearest = np.argsort(-close, axis=1, kind="stable")[:, :overlap]
        shard = group["region"].iloc[0] * n + centres["centre"].to_numpy()[nearest]
        return pd.DataFrame({"id": group["id"].repeat(nearest.shape[1]), "shard": shard.ravel(),
                             "close": np.take_along_axis(close, nearest, 1).ravel()})

    keys = ["region", "part"]
    near = dealt.groupBy(*keys).cogroup(needed.groupBy(*keys)).applyInPandas(compare, "id long, shard int, close double")
    best = near.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(F.struct(-F.col("close"), "shard"))), 1, overlap).alias("best"))
    # Small regions may hold too few centres; -1 fills up the list.
    filled = F.concat("best.shard", F.array_repeat(F.lit(-1), overlap - F.size("best")))
    return points.join(best.select("id", filled.alias("shards")), "id")


def shard_members(points: DataFrame, overlap: int) -> DataFrame:
    """(shard, a, b, part, shards, id, copies, vector): each vector in its ``overlap`` nearest shards.

    ``shards`` lists them, the vector's home first. ``a`` and ``b`` name the pair of parts to search together; a shard of normal size has one part.
    """
    n = points.count()
    regions = min(REGIONS, centres_for(n))
    sample = points.where(drawn(n, 0, max(MIN_FIT_VECTORS, regions * FIT_VECTORS))).select("vector").toPandas()["vector"]
    sample = _matrix(sample) if n else np.ones((1, 1))
    centres = fit_centres(sample, regions)
    nearest_centres = min(overlap, len(centres))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                close = _matrix(batch["vector"]) @ centres.T
                yield batch.assign(shards=list(np.argsort(-close, axis=1, kind="stable")[:, :nearest_centres]))

    assigned = points.mapInPandas(assign, "id long, copies long, vector array<double>, shards array<int>")
    if centres_for(n) > regions:
        in_regions = materialize(assigned.select("id", "vector", F.explode("shards").alias("region")), "regions")
        assigned = split_regions(points, in_regions, -(-centres_for(n) // regions), overlap)
    members = materialize(assigned.withColumn("shard", F.explode("shards")).where("shard >= 0"), "shards")
    parts = members.groupBy("shard").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    placed = members.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    return placed.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "shard", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "shards", "id", "copies", "vector")


def all_in_range(x: np.ndarray, home: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, row) with at least ``min_cosine``, the queries being the rows in ``home``."""
    near = x[home] @ x.T >= min_cosine
    near[np.arange(len(home)), home] = False
    query, row = np.nonzero(near)
    return home[query], row


def find_links(points: DataFrame, min_cosine: float, overlap: int, exact: bool = False) -> DataFrame:
    """(id, links, to): linked vectors of each vector, copies included, and a vector that it reaches.

    The vectors of a shard are searched over the graph, or all compared if ``exact``.
    """
    members = materialize(shard_members(points, overlap), "members")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        edges = pruned_edges(_matrix(group["vector"]))
        return pd.DataFrame({"id": ids, "edges": [ids[e[e >= 0]] for e in edges]})

    keys = ["shard", "a", "b"]
    lists = members.groupBy(*keys).applyInPandas(build, "id long, edges array<long>")
    graph = materialize(lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")), "graph")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids, part = group["id"].to_numpy(), group["part"].to_numpy()
        x = _matrix(group["vector"])
        order = np.argsort(ids)
        lengths = [len(e) for e in group["edges"]]
        flat = np.concatenate(list(group["edges"])).astype("int64") if sum(lengths) else np.empty(0, "int64")
        at = order[np.searchsorted(ids, flat, sorter=order).clip(max=len(ids) - 1)]
        at = np.where(ids[at] == flat, at, -1)
        edges = np.full((len(ids), max(lengths, default=0) or 1), -1)
        edges[np.repeat(np.arange(len(ids)), lengths), np.concatenate([np.arange(n) for n in lengths])] = at
        shard, shards = group["shard"].iloc[0], np.stack(group["shards"])
        home = np.nonzero(shards[:, 0] == shard)[0]
        if not len(home):
            return pd.DataFrame({"id": ids[:0], "links": ids[:0], "to": ids[:0]})
        query, row = all_in_range(x, home, min_cosine) if exact else links_in_range(x, edges, home, min_cosine)
        linked = np.zeros((len(ids), len(ids)), dtype=bool)
        for i in range(0, len(query), PAIRS_AT_ONCE):
            q, r = query[i:i + PAIRS_AT_ONCE], row[i:i + PAIRS_AT_ONCE]
            counted = (part[q] != part[r]) | (group["a"].iloc[0] == group["b"].iloc[0])
            q, r = q[counted], r[counted]
            linked[q, r] = True
            # The found vector counts the pair here too, unless its own search in another shard meets the searching one.
            away = (shards[r, 0] != shard) & (shards[q] == shards[r, :1]).any(axis=1)
            linked[r[~away], q[~away]] = True
        copies = group["copies"].to_numpy()
        links = np.array([copies[near].sum() for near in linked], dtype="int64")
        to = ids[_smallest_linked(len(ids), query, row)]
        kept = (links > 0) | (to != ids)
        return pd.DataFrame({"id": ids[kept], "links": links[kept], "to": to[kept]})

    found = members.join(graph, "id").groupBy(*keys).applyInPandas(search, "id long, links long, to long")
    return materialize(found, "links")


def measure_recall(sample: pd.DataFrame, points: DataFrame, links: DataFrame, min_cosine: float) -> tuple[float, int]:
    """Sum of the shares of their links that ``links`` counts, over the sampled vectors that have any, and their number."""
    ids, x = sample["id"].to_numpy(), _matrix(sample["vector"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), dtype="int64")
        for batch in batches:
            for i in range(0, len(batch), AUDITED):
                part = batch.iloc[i:i + AUDITED]
                near = (x @ _matrix(part["vector"]).T >= min_cosine) & (ids[:, None] != part["id"].to_numpy())
                total += near @ part["copies"].to_numpy()
        yield pd.DataFrame({"id": ids, "all": total})

    true = points.mapInPandas(count, "id long, all long").groupBy("id").agg(F.sum("all").alias("all")).where("all > 0")
    found = links.groupBy("id").agg(F.sum("links").alias("links"))
    hit = F.least("all", F.coalesce("links", F.lit(0))) / F.col("all")
    total, linked = true.join(found, "id", "left").agg(F.sum(hit), F.count("*")).first()
    return total or 0.0, linked


def audit_recall(points: DataFrame, links: DataFrame, groups: DataFrame, min_cosine: float) -> float:
    """Mean share of a vector's links that ``links`` counts, over sampled vectors that have links.

    Samples are compared with every vector. The largest of ``groups`` (id, component) is measured apart from all
    other vectors, and the lower mean is returned. Outside it, sampling goes on until ``LINKED_AUDITED`` vectors
    with links were seen or none is left, so where links are rare, many vectors are compared.
    """
    largest = groups.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1)
    members = groups.join(largest, "component", "left_semi").select("id")
    recalls = []
    for how, wanted in (("left_semi", 1), ("left_anti", LINKED_AUDITED)):
        rest = points.join(members, "id", how).select("id", "vector")
        total, linked, first, size, n = 0.0, 0, 0, AUDITED, rest.count()
        while linked < wanted and first < n:
            sample = rest.where(drawn(n, first, size)).toPandas()
            first, size = first + size, min(2 * size, MAX_AUDITED)
            if len(sample):
                hit, with_links = measure_recall(sample, points, links, min_cosine)
                total, linked = total + hit, linked + with_links
        if linked:
            recalls.append(total / linked)
    return min(recalls, default=1.0)


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.95, min_recall: float = MIN_RECALL) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors that were found at ``min_cosine`` or above, ``component_id`` is the
    smallest vec_id that can be reached over links, and ``kept`` marks the one vector per component that has
    it. Vectors that are null or zero or hold null or non-finite components link with nothing. Vectors of
    different lengths are compared as if filled up with zeros. Repeated rows count as copies; other columns
    are ignored.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("embedding")).select(
        "vec_id", "embedding", norm.alias("norm"), F.xxhash64(F.lit(1), "embedding").alias("h1"), F.xxhash64(F.lit(2), "embedding").alias("h2"))
    valid = rows.where("norm > 0 AND norm < double('infinity') AND vec_id IS NOT NULL")
    width = valid.agg(F.max(F.size("embedding"))).first()[0] or 0
    unit = F.concat(F.transform("embedding", lambda x: x.cast("double") / F.col("norm")),
                    F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    points = materialize(valid.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first(unit).alias("vector")), "vectors")

    search, overlap, exact = points.select("id", "copies", "vector"), OVERLAP, False
    while True:
        links = find_links(search, min_cosine, overlap, exact)
        groups = connected_components(links.select(F.col("id").alias("src"), F.col("to").alias("dst"))).toDF("id", "component")
        if exact and overlap >= centres_for(search.count()) or audit_recall(search, links, groups, min_cosine) >= min_recall:
            break
        exact, overlap = True, 2 * overlap if exact else overlap
    labels = points.select("h1", "h2", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups, "id", "left").select(F.col("h1"), F.col("h2"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                     F.coalesce("component", "id").alias("component_id"))
    linked = valid.select("vec_id", "h1", "h2").join(labels, ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT coalesce(norm > 0 AND norm < double('infinity') AND vec_id IS NOT NULL, false)").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their links of cosine 0.95 or more."""
    return near_duplicates(corpus(spark, tables_dir, "embeddings"))
