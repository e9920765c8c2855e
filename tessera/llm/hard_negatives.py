"""Hard negatives: vectors of another label that score nearly as high as one of the anchor's own label.

Anchors are clustered by direction.  For each cluster the candidates are
sorted once by an upper bound of their inner product with any of its members:
the candidate's length times the cosine of its angle to the cluster's centre,
less the cluster's own opening angle.  All members walk this shared list from
the top, and each stops at the first bound that cannot beat what it has, which
certifies its result.  Bounds only save work: every candidate is on the list.

The list is divided over the tasks that hold the candidates.  Anchors are
taken in blocks of bounded size, and each block's result is stored before the
next one starts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import stored
from tessera.llm.vector_search import LEAST, Best, farthest_first, matrix, products

#: Anchors that share a pass over the candidates, their clusters, and the rows from which first limits are taken.
ANCHOR_BLOCK, CLUSTERS, SAMPLE = 4096, 32, 2000
#: List entries taken at a time, and members that take them together.
STEP, MEMBERS = 256, 1024
FOUND = "anchor_id long, positive_score long, vec_id long, score long"


@dataclass
class Wanted:
    """What is searched for: one row for each anchor, or for each anchor and positive score."""

    anchor: np.ndarray      # row of the anchor in the block
    positive: np.ndarray    # score of the positive; LEAST where positives themselves are searched
    least: np.ndarray       # lowest score that counts


@dataclass
class Anchors:
    """A block of anchors and its clusters."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray     # unit vectors
    cluster: np.ndarray     # of each anchor
    opening: np.ndarray     # widest angle between a centre and its anchors


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays zero."""
    length = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle of each vector to each centre; the bound is zero for a zero vector, whatever its angle."""
    return np.arccos(np.clip(unit(vectors) @ centres.T, -1, 1)) * vectors.any(axis=1)[:, None]


def clustered(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Group a block of anchors by direction: spread centres, moved twice to the mean of their anchors."""
    directions = unit(vectors)
    centres = farthest_first(directions, CLUSTERS)
    for _ in range(2):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(sums.any(axis=1)[:, None], unit(sums), centres)
    gaps = angles(vectors, centres)
    cluster = gaps.argmin(axis=1)
    opening = np.zeros(len(centres))
    np.maximum.at(opening, cluster, gaps[np.arange(len(cluster)), cluster])
    return Anchors(ids, labels, vectors, centres, cluster, opening)


def walk(anchors: Anchors, wanted: Wanted, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Offer candidates to all searches: per cluster one list in order of the bound, left by each search when it is certain."""
    reach = np.linalg.norm(vectors.astype(float), axis=1)[:, None] * np.cos(np.maximum(angles(vectors, anchors.centres) - anchors.opening, 0))
    length = np.linalg.norm(anchors.vectors.astype(float), axis=1)
    own_cluster = anchors.cluster[wanted.anchor]
    for cluster in np.unique(own_cluster):
        shared = np.argsort(-reach[:, cluster], kind="stable")
        everyone = np.flatnonzero(own_cluster == cluster)
        for members in np.split(everyone, range(MEMBERS, len(everyone), MEMBERS)):
            for start in range(0, len(shared), STEP):
                # half a unit and a little more cover the rounding of the bound; scores are whole numbers
                bound = length[wanted.anchor[members]] * reach[shared[start], cluster]
                members = members[bound + np.abs(bound) * 1e-9 + 0.5 >= best.needed()[members]]
                if not len(members):
                    break
                part = shared[start:start + STEP]
                rows, place = np.unique(wanted.anchor[members], return_inverse=True)
                scores = products(anchors.vectors[rows], vectors[part])[place]
                same = anchors.labels[wanted.anchor[members], None] == labels[part]
                positive = wanted.positive[members, None]
                fits = np.where(positive == LEAST, same, ~same & (scores <= positive)) & (scores >= wanted.least[members, None])
                best.add(members, np.where(fits, scores, LEAST), ids[part])


def search(candidates: DataFrame, sample: tuple, anchors: Anchors, wanted: Wanted, k: int) -> DataFrame:
    """The ``k`` best candidates for each search of a block, ranked; equal scores go to the smaller id."""
    # the k-th best score in the sample can only be too low
    first = Best(anchors.ids[wanted.anchor], k, wanted.least)
    walk(anchors, wanted, first, *sample)
    shared = candidates.sparkSession.sparkContext.broadcast((anchors, wanted, first.needed()))

    def run(batches):
        anchors, wanted, floor = shared.value
        best = Best(anchors.ids[wanted.anchor], k, floor)
        for batch in batches:
            if batch.num_rows:
                walk(anchors, wanted, best, batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"]))
        some = best.scores > LEAST
        if some.any():
            n = some.sum(axis=1)
            columns = [np.repeat(best.query_ids, n), np.repeat(wanted.positive, n), best.ids[some], best.scores[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_score", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return candidates.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with components floor(scale * x), of the rows that take part."""
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & good).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0)).where(F.size("vector") > 0)


def mine(vectors: DataFrame, anchors, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives the hardest negatives.

    vectors: ``vec_id``, ``embedding``, ``label`` (a whole number); other
    columns are ignored.  ``anchors`` is a condition that picks the anchors.
    Components become floor(scale * x) and scores are integer inner products;
    equal scores go to the smaller id.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  Negatives
    have another label and from ``least_percent`` to 100 percent of the
    positive's score.  Rows without id or label, with null or non-finite
    components, or of another length than most take no part.  Of several
    anchors with one id the one of smallest label and vector counts.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``; nothing where no negative fits.
    """
    spark = vectors.sparkSession
    candidates = stored(usable(vectors, scale), "candidates")
    asked = stored(
        candidates.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
        .repartitionByRange("vec_id"), "anchors")
    arrays = lambda rows: (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].combine_chunks()))
    sample, last, found = candidates.limit(SAMPLE).toArrow(), None, []
    while True:
        rows = (asked if last is None else asked.where(F.col("vec_id") > last)).orderBy("vec_id").limit(ANCHOR_BLOCK).toArrow()
        if not rows.num_rows:
            break
        block = clustered(*arrays(rows))
        last, known = int(block.ids[-1]), arrays(sample)
        everyone = np.arange(len(block.ids))
        own = stored(search(candidates, known, block, Wanted(everyone, np.full(len(everyone), LEAST), np.full(len(everyone), LEAST + 1)), positives), "positives")
        own = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        # a negative score has no whole numbers between its share and itself
        pairs = own.where("positive_score >= 0").select("anchor_id", "positive_score").distinct().toArrow()  # ``positives`` an anchor at most
        if pairs.num_rows:
            score = pairs["positive_score"].to_numpy()
            wanted = Wanted(np.searchsorted(block.ids, pairs["anchor_id"].to_numpy()), score, -(-least_percent * score // 100))
            hard = search(candidates, known, block, wanted, negatives)
            found.append(stored(own.join(hard, ["anchor_id", "positive_score"]).select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found)
