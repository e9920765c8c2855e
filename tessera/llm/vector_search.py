"""Exact search for the highest inner products through a pivot-distance index.

One more coordinate gives all vectors the same length; the highest inner
product then belongs to the smallest distance.  The index keys every vector by
its nearest pivot and its distance to it and is stored in this order, so a run
of rows is an annulus around one pivot.  By the triangle inequality a vector
in an annulus is no nearer to the query than the query's own distance to the
pivot is from the annulus.  Annuli are searched from the nearest outwards, and
those that cannot reach a query's k-th best score are skipped for it.

The bounds only save work: every vector is in the index and the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import stored

#: Pivots, the sample that they are chosen from, rows in an annulus, queries searched together.
PIVOTS, SAMPLE, ANNULUS, QUERY_BLOCK = 64, 2000, 512, 4096
LEAST = -(2**62)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` with components floor(scale * x); rows without id, or with null or non-finite components, go."""
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & good).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as an integer matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def farthest_first(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` points, each as far as possible from those before."""
    chosen, gap = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def distances(points: np.ndarray, pivots: np.ndarray, radius: float) -> np.ndarray:
    """Distance of each point to each pivot after the extra coordinate; ``radius`` is the greatest length."""
    a, b = (points**2).sum(axis=1), (pivots**2).sum(axis=1)
    rest = np.sqrt(np.maximum(radius**2 - a, 0))[:, None] * np.sqrt(np.maximum(radius**2 - b, 0))
    return np.sqrt(np.maximum(2 * radius**2 - 2 * (points @ pivots.T + rest), 0))


def query_distances(queries: np.ndarray, pivots: np.ndarray, radius: float) -> np.ndarray:
    """Distance of each query (extra coordinate zero) to each pivot."""
    return np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] + radius**2 - 2 * queries @ pivots.T, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """All vectors with ``pivot`` and ``distance``, stored in this order."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                gaps = distances(matrix(batch["vector"]).astype(float), pivots, radius)
                near = gaps.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(gaps[np.arange(len(near)), near])], ["vec_id", "vector", "pivot", "distance"])

    keyed = stored(vectors.mapInArrow(run, "vec_id long, vector array<long>, pivot long, distance double"), "keyed-vectors")
    order = ["pivot", "distance", "vec_id"]  # the id divides the copies of a common vector
    return stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "vector-index")


class Best:
    """The k best scores so far of each query, ties to the smaller vector id."""

    def __init__(self, query_ids: np.ndarray, k: int, floor: np.ndarray):
        self.query_ids, self.k, self.floor = query_ids, k, floor
        self.scores = np.full((len(query_ids), k), LEAST)
        self.ids = np.full((len(query_ids), k), 2**63 - 1)

    def needed(self) -> np.ndarray:
        """Score that a new vector must reach."""
        return np.maximum(self.scores[:, -1], self.floor)

    def add(self, queries: np.ndarray, scores: np.ndarray, vec_ids: np.ndarray) -> None:
        """Offer each of the ``queries`` (positions) the scores of all ``vec_ids``."""
        scores = np.where(self.query_ids[queries, None] == vec_ids, LEAST, scores)
        hopeful = (scores >= self.needed()[queries, None]).any(axis=1)
        queries, scores = queries[hopeful], scores[hopeful]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(vec_ids, (len(queries), len(vec_ids)))], axis=1)
        first = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating point where that is exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


def search_rows(best: Best, queries: np.ndarray, gaps: np.ndarray, radius: float, rows: pa.RecordBatch) -> None:
    """Search index rows: annuli around one pivot each, from the nearest outwards."""
    points, ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
    pivot, distance = rows["pivot"].to_numpy(), rows["distance"].to_numpy()
    edges = np.unique(np.concatenate([np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot), ANNULUS), [len(pivot)]]))
    inner, outer, own = distance[edges[:-1]], distance[edges[1:] - 1], gaps[:, pivot[edges[:-1]]]
    bound = np.maximum(np.maximum(own - outer, inner - own), 0)
    length = (queries.astype(float) ** 2).sum(axis=1)
    # half a unit and a little more cover the rounding of distances; scores are whole numbers
    reach = (length[:, None] + radius**2 - (bound * (1 - 1e-9)) ** 2) / 2 * (1 + 1e-9) + 0.5
    for ring in np.argsort(bound.min(axis=0), kind="stable"):
        open_queries = np.flatnonzero(reach[:, ring] >= best.needed())
        if len(open_queries):
            part = slice(edges[ring], edges[ring + 1])
            best.add(open_queries, products(queries[open_queries], points[part]), ids[part])


def top_k(vectors: DataFrame, queries, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for each query, never the query itself.

    vectors: ``vec_id``, ``embedding``; other columns are ignored.  ``queries``
    is a condition that picks the query rows.  Components become
    floor(scale * x).  Vectors with null or non-finite components, of another
    length than most (of equally common lengths the longest counts), or without
    an id take no part.  Equal scores go to
    the smaller id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale)
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes and sizes["size"]
    kind = "query_id long, rank int, vec_id long, score long"
    if not size:
        return spark.createDataFrame([], kind)
    whole = whole.where(F.size("vector") == size)
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    radius = whole.agg(F.sqrt(F.max(square))).first()[0] * (1 + 1e-12)
    sample = whole.limit(SAMPLE).toArrow()
    known, known_ids = matrix(sample["vector"].combine_chunks()), sample["vec_id"].to_numpy()
    pivots = farthest_first(known.astype(float), PIVOTS)
    index = build_index(whole, pivots, radius)
    asked = stored(whole.where(queries).dropDuplicates(["vec_id"]).repartitionByRange("vec_id"), "queries")
    found, last = None, None
    while True:
        block = (asked if last is None else asked.where(F.col("vec_id") > last)).orderBy("vec_id").limit(QUERY_BLOCK).toArrow()
        if not block.num_rows:
            break
        own, own_ids = matrix(block["vector"].combine_chunks()), block["vec_id"].to_numpy()
        last = int(own_ids[-1])
        # the k-th best score in the sample can only be too low
        seen = Best(own_ids, k, np.full(len(own), LEAST))
        seen.add(np.arange(len(own)), products(own, known), known_ids)
        shared = spark.sparkContext.broadcast((own, own_ids, query_distances(own.astype(float), pivots, radius), seen.needed()))

        def run(batches, shared=shared):
            own, own_ids, gaps, floor = shared.value
            best = Best(own_ids, k, floor)
            for batch in batches:
                if batch.num_rows:
                    search_rows(best, own, gaps, radius, batch)
            some = best.scores > LEAST
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own_ids, some.sum(axis=1))), pa.array(best.ids[some]), pa.array(best.scores[some])], ["query_id", "vec_id", "score"])

        part = index.mapInArrow(run, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], kind)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
