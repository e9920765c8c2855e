"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Rows are the leaves of one binary tree for each group (say, a language), in
the order of their ids; the tops of these trees are the leaves of one last
tree, whose top is the root.  Every node carries the interval of leaf ranks
that it covers.  Intervals nest, so a node's ancestors are the nodes whose
intervals contain its own, and its siblings cover what its parent's interval
holds beside it.

The trees are built and read in bands of ``HEIGHT`` levels.  Nodes of a band
meet in buckets of at most 2^HEIGHT neighbours, each of which one task hashes
alone, so a group that holds all rows is spread like any other.  On the way
back a containment join hands each bucket the siblings of its ancestors.  Only ids and digests
are shuffled, never the rows' own values.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tessera.llm.common import stored

#: Levels that one task climbs at once.
HEIGHT = 10
STEPS = "array<struct<before: string, after: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the byte count, a colon and the value as text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings of its ``proof``."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def levels(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return max(size - 1, 0).bit_length()


def climb(nodes: list[tuple[int, int, str]], height: int) -> list[list[tuple[int, int, str]]]:
    """All levels of a bucket, lowest first.  A node is (first rank, end, digest); two neighbours make one, a last one alone too."""
    rows = [nodes]
    for _ in range(height):
        runs = [rows[-1][k:k + 2] for k in range(0, len(rows[-1]), 2)]
        rows.append([(run[0][0], run[-1][1], hashlib.sha256("".join(n[2] for n in run).encode()).hexdigest()) for run in runs])
    return rows


def proofs(rows: list[list[tuple[int, int, str]]], above: list) -> list[list]:
    """Steps from each node of the lowest level to the root; ``above`` are those of the bucket's top node."""
    paths = [above]
    for parents, nodes in zip(rows[::-1], rows[-2::-1]):
        own, k = [], 0
        for (_, end, _), path in zip(parents, paths):
            inside = k
            while inside < len(nodes) and nodes[inside][1] <= end:
                inside += 1
            for first, last, _ in nodes[k:inside]:
                # the parent's interval without the node's own
                before = "".join(n[2] for n in nodes[k:inside] if n[1] <= first)
                after = "".join(n[2] for n in nodes[k:inside] if n[0] >= last)
                own.append([(before, after), *path])
            k = inside
        paths = own
    return paths


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``first`` (rank in its tree, from 0), ``end`` and ``size`` (leaves of the tree) by order of ``id``, then ``digest``."""
    order = ["tree", "id", "digest"]
    placed = stored(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "leaves")
    # a tree's rows lie together in each partition, so a partition needs one offset for each tree
    parts = placed.groupBy("tree", F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("start"))
    tree = Window.partitionBy("tree")
    offsets = parts.select(
        F.col("tree").alias("_tree"), "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("start")).alias("offset"),
        F.sum("n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.shiftright("place", 33) == F.col("part"))
    first = F.col("place") + F.col("offset")
    return placed.join(offsets, same).select(
        "tree", "size", first.alias("first"), (first + 1).alias("end"), "digest", *[c for c in leaves.columns if c not in ("tree", "digest")])


def buckets(nodes: DataFrame, band: int) -> DataFrame:
    """Nodes at the foot of a band, gathered where they share the node at its top."""
    own = [c for c in nodes.columns if c not in ("tree", "size")]
    return nodes.groupBy("tree", "size", F.shiftright("first", HEIGHT * (band + 1)).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct(*own))).alias("nodes"))


def tops(gathered: DataFrame, band: int) -> DataFrame:
    """The node at the top of each bucket."""

    def run(batches):
        for batch in batches:
            out = []
            for tree, size, nodes in zip(*(batch[c].to_pylist() for c in ("tree", "size", "nodes"))):
                height = min(HEIGHT, max(levels(size) - HEIGHT * band, 0))
                out.append((tree, size, *climb([(n["first"], n["end"], n["digest"]) for n in nodes], height)[-1][0]))
            if out:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["tree", "size", "first", "end", "digest"])

    return gathered.mapInArrow(run, "tree string, size long, first long, end long, digest string")


def with_proofs(gathered: DataFrame, band: int) -> DataFrame:
    """The nodes of each bucket with their ``proof``; ``above`` is the proof of the bucket's top node."""
    node = gathered.schema["nodes"].dataType.elementType
    step = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                size, above = row["size"][0].as_py(), [(s["before"], s["after"]) for s in row["above"][0].as_py()]
                members = row["nodes"].flatten()
                nodes = list(zip(*(members.field(c).to_pylist() for c in ("first", "end", "digest"))))
                found = proofs(climb(nodes, min(HEIGHT, max(levels(size) - HEIGHT * band, 0))), above)
                tree = pa.array([row["tree"][0].as_py()] * len(nodes), pa.string())
                yield pa.RecordBatch.from_arrays([tree, members, pa.array(found, step)], ["tree", "node", "proof"])

    return gathered.mapInArrow(run, StructType().add("tree", "string").add("node", node).add(StructType.fromDDL(f"proof {STEPS}")[0])).select("tree", "node.*", "proof")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The buckets of every band, lowest first, and the top node of every tree."""
    nodes = ranked(leaves)
    bands, top = [], None
    while top is None or top.where("first > 0").limit(1).count():
        bands.append(stored(buckets(nodes if top is None else top, len(bands)), "buckets"))
        top = stored(tops(bands[-1], len(bands) - 1), "nodes")
    return bands, top


def descend(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """All leaves with their proofs, from the proof of each tree's top node: ``tree``, ``first``, ``end``, ``proof``."""
    for band in reversed(range(len(bands))):
        held = above.select(F.col("tree").alias("_tree"), F.col("first").alias("_first"), F.col("end").alias("_end"),
                            F.shiftright("first", HEIGHT * (band + 1)).alias("_bucket"), F.col("proof").alias("above"))
        inside = (F.get("nodes", F.lit(0))["first"] >= F.col("_first")) & (F.element_at("nodes", -1)["end"] <= F.col("_end"))
        same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("bucket") == F.col("_bucket")) & inside
        above = with_proofs(bands[band].join(held, same).select("tree", "size", "nodes", "above"), band)
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the trees and return every leaf with its proof.

    leaves: ``tree`` (string; null is a tree of its own and comes first),
    ``id``, ``digest`` (lower-case hex) and any other columns but ``size``,
    ``first``, ``end`` and ``proof``, which should be small as they travel along.
    Leaves of a tree are ordered by id, those without one first; rows of equal
    id are leaves of their own, ordered by digest.  Trees are ordered by name
    as UTF-8 bytes.  Returns the columns of ``leaves`` with ``subroot``,
    ``root`` and ``proof``: for each level up to the root the siblings that
    come before and after.  An empty table gives no rows.
    """
    bands, subroots = grow(leaves.withColumn("tree", F.col("tree").cast("string")))
    crowns, root = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.col("end").alias("leaves")))
    found = root.first()
    crown = stored(
        descend(crowns, root.withColumn("proof", F.array().cast(STEPS))).select(
            F.col("id").alias("tree"), F.lit(0).cast("long").alias("first"), F.col("leaves").alias("end"), "proof",
            F.col("digest").alias("subroot"), F.lit(found and found["digest"]).cast("string").alias("root")),
        "subroots")
    rows = descend(bands, crown)
    names = crown.select(F.col("tree").alias("_tree"), "subroot", "root")
    return rows.join(names, F.col("tree").eqNullSafe(F.col("_tree"))).select(*[f"`{c}`" for c in leaves.columns], "subroot", "root", "proof")
