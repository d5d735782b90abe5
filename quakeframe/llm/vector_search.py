"""Exact top-k search by inner product with two cover trees.

Queries and stored vectors are indexed alike: a node has a centre, the radius that covers its vectors, and
children around centres that lie far apart. For two nodes, centres and radii bound every inner product between
them. If the bound is below the worst k-th score in the query node, the pair of nodes is skipped whole;
otherwise the wider node is opened, and two leaves are compared exactly.

Queries are dealt into blocks and stored vectors into parts, both of bounded size. Spark brings every block together
with every part; such a group builds both trees, searches them, and returns the k best of its part, and Spark ranks these.
So no process holds more than one block and one part, and a lost executor costs only the groups that it held.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.llm.tables import corpus
from quakeframe.session import materialize

#: Queries and stored vectors that one group searches, about (64 numbers each: 16 and 32 MB).
BLOCK_QUERIES = 32_768
PART_VECTORS = 65_536

#: Scores with so many stored vectors give every query a first lower bound for its k-th score.
FIRST_VECTORS = 4096

LEAF = 128
MAX_CHILDREN = 32


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Index ``points``; each level's centres are chosen farthest first until they cover half the radius."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows].mean(axis=0)
    own = points[rows]
    radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
    if len(rows) <= LEAF or radius == 0:
        return Node(centre, radius, rows, [])
    nearest, closest = np.zeros(len(rows), dtype=int), np.full(len(rows), np.inf)
    for child in range(MAX_CHILDREN):
        far = int(closest.argmax()) if child else 0
        if child and closest[far] <= (radius / 2) ** 2:
            break
        distance = ((own - own[far]) ** 2).sum(axis=1)
        nearest[distance < closest] = child
        closest = np.minimum(closest, distance)
    return Node(centre, radius, rows, [cover_tree(points, rows[nearest == c]) for c in np.unique(nearest)])


class BestScores:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.vectors, self.floor, self.k = ids, vectors, floor, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        return float(np.maximum(self.scores[rows, -1], self.floor[rows]).min())

    def compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        useful = scores >= np.maximum(self.scores[rows, -1], self.floor[rows])[:, None]
        some, columns = useful.any(axis=1) & (scores.max(axis=1) > -np.inf), useful.any(axis=0)
        rows = rows[some]
        if len(rows):
            everything = np.hstack([self.scores[rows], scores[some][:, columns]])
            names = np.hstack([self.found[rows], np.broadcast_to(ids[columns], (len(rows), columns.sum()))])
            order = np.lexsort((names, -everything), axis=-1)[:, :self.k]
            self.scores[rows] = np.take_along_axis(everything, order, 1)
            self.found[rows] = np.take_along_axis(names, order, 1)


def search_trees(query: Node, data: Node, best: BestScores, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Compare all pairs below two nodes, closest children first, except those that the bound rules out."""
    reach = (query.centre @ data.centre + query.radius * np.linalg.norm(data.centre)
             + data.radius * np.linalg.norm(query.centre) + query.radius * data.radius)
    if reach + 1e-9 * abs(reach) + 1e-6 < best.worst(query.rows):
        return
    if data.children and (data.radius >= query.radius or not query.children):
        for child in sorted(data.children, key=lambda c: -float(query.centre @ c.centre)):
            search_trees(query, child, best, ids, vectors)
    elif query.children:
        for child in query.children:
            search_trees(child, data, best, ids, vectors)
    else:
        best.compare(query.rows, ids[data.rows], vectors[data.rows])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other vectors of each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and vector (numbers). Scores are inner products in double precision, exact for
    integers up to 2**53, and ties go to the smaller vec_id. Unusable vectors and null ids take no part,
    shorter vectors count as filled up with zeros. Repeated rows count once; of different vectors with one id, the
    smallest counts.
    """
    named = vectors.where(usable("vector") & F.col("vec_id").isNotNull()).select("vec_id", F.col("vector").cast("array<double>"))
    rows = materialize(named.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    blocks = max(1, -(-n_queries // BLOCK_QUERIES))
    parts = max(-(-n // PART_VECTORS), 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    first = rows.limit(FIRST_VECTORS).toPandas()
    first_ids, first_vectors = first["vec_id"].to_numpy("int64"), _matrix(first["vector"], width or 0)

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = BestScores(batch["vec_id"].to_numpy("int64"), _matrix(batch["vector"], width), np.full(len(batch), -np.inf), k)
            for i in range(0, len(batch), LEAF):
                start.compare(np.arange(i, min(i + LEAF, len(batch))), first_ids, first_vectors)
            yield batch.assign(floor=start.scores[:, -1])

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        ids, points = asked["vec_id"].to_numpy("int64"), _matrix(asked["vector"], width)
        best = BestScores(ids, points, asked["floor"].to_numpy("float64"), k)
        if len(asked) and len(stored):
            data = _matrix(stored["vector"], width)
            search_trees(cover_tree(points), cover_tree(data), best, stored["vec_id"].to_numpy("int64"), data)
        query, place = np.nonzero(best.scores > -np.inf)
        return pd.DataFrame({"query_id": ids[query], "vec_id": best.found[query, place], "score": best.scores[query, place]})

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = rows.where(is_query).mapInPandas(bound, "vec_id long, vector array<double>, floor double").select(
        "*", dealt(blocks).alias("block"), each(parts).alias("part"))
    stored = rows.select("*", dealt(parts).alias("part"), each(blocks).alias("block"))
    found = asked.groupBy("block", "part").cogroup(stored.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, scored on components in steps of 1/64."""
    table = corpus(spark, tables_dir, "embeddings").where(usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    found = top_k(table.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
    return found.withColumn("score", F.col("score").cast("long"))
