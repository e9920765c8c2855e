"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint is mapped to its segment-popcount embedding: 32 segments of two
bits, each with its number of set bits.  The Manhattan distance of two
embeddings never exceeds the number of differing bits, so it is a lower bound.

The range join runs on a grid over the embedding.  The segments form bands, and
counts that differ by ``distance`` at most leave all but ``distance`` bands
alike, so each fingerprint enters one grid cell for every choice of that many
bands.  With more bands a fingerprint enters more cells, but the cells have
fewer members; the number of bands grows with the fingerprints, so that
comparisons don't grow with their square.  Inside a cell the Manhattan bound is
tested first and then the exact bit distance.  Crowded cells are divided into
blocks, every pair of which is compared in a task of its own.  A cell reports
links to one member of each local group and not all pairs, which joins the same
documents.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import text_batches
from tessera.llm.common import LAST_ID, as_rows, shown_id, stored
from tessera.llm.components import connected_components

SEED = 42
SEGMENTS = 32
#: Fingerprints in one block of a crowded cell.
BLOCK = 2000
#: Comparisons that take as long as bringing one fingerprint to one cell.
ENTRY_COST = 100
LOW = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash over word shingles; words are split at ASCII white space, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    stops = ends[len(ends) - n:]
    view = memoryview(joined)
    hashes = np.array([xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in zip(starts[:n].tolist(), stops.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 4096):
        ones += np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def popcounts(prints: np.ndarray) -> np.ndarray:
    """The embedding: the counts of all two-bit segments, two bits each."""
    return prints - ((prints >> np.uint64(1)) & LOW)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of two packed embeddings."""
    differ = a ^ b  # of two counts from 0 to 2: 1 and 3 mean a distance of one, 2 means two
    low, high = differ & LOW, (differ >> np.uint64(1)) & LOW
    return np.bitwise_count(low).astype(np.int64) + 2 * np.bitwise_count(high & ~low)


def fitting_bands(prints: int, distance: int) -> int:
    """Number of bands that takes the least work to link ``prints`` fingerprints."""

    def work(bands: int) -> float:
        # random segments have equal counts in 3 of 8 cases
        members = prints * (3 / 8) ** (SEGMENTS * (bands - distance) / bands)
        return comb(bands, distance) * (ENTRY_COST + members)

    return min(range(distance + 2, min(SEGMENTS, distance + 5) + 1), key=work, default=distance + 2)


def cell_masks(distance: int, bands: int) -> list[int]:
    """For every choice of ``bands - distance`` bands, the bits of the packed embedding that name a grid cell."""
    mask = [sum(3 << (2 * int(s)) for s in band) for band in np.array_split(np.arange(SEGMENTS), bands)]
    return [sum(chosen) for chosen in combinations(mask, bands - distance)]


def linked_pairs(cells: np.ndarray, prints: np.ndarray, sides: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints in equal ``cells`` (sorted), each by its lag to the other.

    sides: 0 where all members are compared, else 1 or 2, and only members of
    different sides are.
    """
    found_a, found_b, at, lag = [], [], np.arange(len(cells) - 1), 1
    counts = popcounts(prints)
    while len(at := at[at < len(cells) - lag]) and len(at := at[cells[at] == cells[at + lag]]):
        near = at[((sides[at] == 0) | (sides[at] != sides[at + lag])) & (manhattan(counts[at], counts[at + lag]) <= distance)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= distance]
        found_a.append(near)
        found_b.append(near + lag)
        lag += 1
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (np.empty(0, int), np.empty(0, int))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``n`` positions joined by the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def fingerprint_links(prints: DataFrame, distance: int, bands: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``print`` values within ``distance`` bits.

    Any number of ``bands`` above ``distance`` finds all links; by default it fits the number of values.
    """
    masks = np.array(cell_masks(distance, bands or fitting_bands(prints.count(), distance)), np.uint64)

    def spread(batches):
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            counts = popcounts(own)
            for k, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), k, np.int32)), pa.array((counts & mask).view(np.int64)), batch["print"]], ["mask", "cell", "print"])

    def compare(batches):
        def links(rows: pa.Table):
            own = rows["print"].to_numpy().view(np.uint64)
            keys = np.stack([rows[c].to_numpy() for c in ("mask", "cell", "block", "other")])
            group = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
            a, b = linked_pairs(group, own, rows["side"].to_numpy(), distance)
            root = local_roots(len(own), a, b)
            moved = np.flatnonzero(root != np.arange(len(own)))
            return pa.RecordBatch.from_arrays([pa.array(own[moved].view(np.int64)), pa.array(own[root[moved]].view(np.int64))], ["a", "b"]), int(np.searchsorted(group, group[-1]))

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            if not rows.num_rows:
                continue
            keys = rows.select(["mask", "cell", "block", "other"])
            same = np.ones(rows.num_rows, bool)
            for c in keys.column_names:
                value = keys[c].to_numpy()
                same &= value == value[-1]
            cut = int(np.argmax(same))  # the last cell may go on in the next batch
            if cut:
                yield links(rows.slice(0, cut))[0]
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield links(rest)[0]

    cells = prints.select("print").mapInArrow(spread, "mask int, cell long, print long")
    crowded = stored(cells.groupBy("mask", "cell").count().where(F.col("count") > BLOCK), "crowded-cells")
    plain = F.lit(0)
    if crowded.isEmpty():
        dealt = cells.select("*", plain.alias("block"), plain.alias("other"), plain.alias("side"))
    else:
        blocks = F.ceil(F.col("count") / BLOCK).cast("int")
        own = F.when(F.col("count").isNull(), plain).otherwise(F.pmod(F.xxhash64("print"), blocks).cast("int"))
        others = F.when(F.col("count").isNull(), F.array(plain)).otherwise(F.sequence(plain, blocks - 1))
        dealt = cells.join(crowded, ["mask", "cell"], "left").select("mask", "cell", "print", own.alias("own"), F.explode(others).alias("with")).select(
            "mask", "cell", "print", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"),
            F.when(F.col("own") == F.col("with"), 0).when(F.col("own") < F.col("with"), 1).otherwise(2).alias("side"))
    keys = ["mask", "cell", "block", "other"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint of every document and the component it belongs to.

    documents: ``doc_id``, ``text`` (null: empty, fingerprint zero); other
    columns are ignored.  Returns one row per input row: ``doc_id``,
    ``text_hash`` (tells rows with equal ids apart), ``print`` (the bits as a
    signed 64-bit integer), ``root``, the fingerprint that names the component,
    and ``component_id``, the smallest id that links of ``distance`` bits or
    fewer reach.  Rows without an id come last: their ``component_id`` is null
    only if no member has an id.  Components can share a ``component_id`` where
    ids are missing or repeated, but never a ``root``.
    """

    def run(batches):
        for batch in text_batches(batches):
            bits = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "print"])

    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.xxhash64(whole).alias("text_hash"), whole.cast("binary").alias("text"))
    printed = stored(rows.mapInArrow(run, "doc_id long, text_hash long, print long"), "fingerprints")
    classes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes, distance))
    rooted = stored(classes.join(roots.select(F.col("node").alias("print"), "root"), "print", "left").withColumn("root", F.coalesce("root", "print")), "fingerprint-roots")
    firsts = stored(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "component-ids")
    # only fingerprints whose class has another smallest document need a component of their own
    found = stored(rooted.join(firsts, "root").select("print", "root", "component_id"), "fingerprint-components")
    return printed.join(found, "print").select(shown_id(), "text_hash", "print", "root", shown_id("component_id"))


def keep_first(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate component, that of smallest id, with its own columns."""
    rows = as_rows(documents, "text")
    groups = stored(near_duplicates(documents, shingle, distance).select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.col("text_hash").alias("row_hash"), "root"), "near-duplicates")
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "row_hash")).alias("first"))
    kept = rows.join(first.select("first.*").hint("shuffle_hash"), ["doc_id", "row_hash"], "left_semi")
    if not groups.groupBy("doc_id", "row_hash").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "row_hash"])  # rows equal in id and text
    return kept.select("row.*")
