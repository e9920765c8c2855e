"""Removal of lines that occur in several documents, found through two Bloom filters.

One pass notes every line key in a filter for keys seen once; a key that is
already there also enters a filter for keys seen twice.  The filters of all
tasks are merged section by section: a bit that two tasks set counts as seen
twice.  The second filter has no false negatives, so only keys that it holds
can repeat.  Only these lines are shuffled, to confirm the repeat by the key
itself and to find the first document that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import text_batches
from tessera.llm.common import LAST_ID, row_schema, stored

#: Filter bits for each line, and the size to which a filter grows: 64 MB, the most that is broadcast.
#: With fewer bits a line more lines are suspected and confirmed; the result is the same.
BITS_PER_LINE, MOST_BITS = 16, 1 << 29
SECTION_BYTES = 1 << 16
MIN_CHARS = 10


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> dict[bytes, list[int]]:
    """Line numbers of each key in a text; keys are trimmed and lower-cased, short ones left out."""
    found: dict[bytes, list[int]] = {}
    for k, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key) >= min_chars <= len(key.decode()):
            found.setdefault(key, []).append(k)
    return found


def bit_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each hash; ``bits`` is a power of two."""
    mask = np.uint64(bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20) & mask


def masks(places: np.ndarray) -> np.ndarray:
    """The byte in which each place is the bit that is set."""
    return np.uint8(128) >> (places & np.uint64(7)).astype(np.uint8)


def all_set(bits: np.ndarray, *places: np.ndarray) -> np.ndarray:
    """Whether the packed ``bits`` hold the bits at all ``places`` of a hash."""
    return np.logical_and.reduce([bits[at >> np.uint64(3)] & masks(at) > 0 for at in places])


class LineFilters:
    """Bits of keys seen once and of keys seen twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Note one hash for each document and key."""
        own, counts = np.unique(hashes, return_counts=True)
        a, b = bit_places(own, self.bits)
        again = (counts > 1) | all_set(self.once, a, b)
        for places in (a, b):
            np.bitwise_or.at(self.once, places >> np.uint64(3), masks(places))
            np.bitwise_or.at(self.twice, places[again] >> np.uint64(3), masks(places[again]))

    def sections(self):
        """``section, once, twice`` as bytes, without the sections that hold nothing."""
        for k in range(0, len(self.once), SECTION_BYTES):
            part = self.once[k:k + SECTION_BYTES]
            if part.any():
                yield k // SECTION_BYTES, part.tobytes(), self.twice[k:k + SECTION_BYTES].tobytes()


def filter_bits(documents: DataFrame) -> int:
    """Size of each filter, from the number of lines."""
    lines = documents.select(F.sum(F.octet_length("text") - F.octet_length(F.translate("text", "\n", "")) + 1)).first()[0] or 0
    return int(min(MOST_BITS, max(8 * SECTION_BYTES, 1 << int(BITS_PER_LINE * lines).bit_length())))


def repeated_filter(documents: DataFrame, bits: int) -> bytes:
    """Packed bits of the merged filter for keys seen twice."""

    def build(batches):
        own = LineFilters(bits)
        for batch in text_batches(batches):
            hashes = [xxhash.xxh3_64_intdigest(key) for text in batch["text"].to_pylist() for key in line_keys(text)]
            own.add(np.array(hashes, np.uint64))
        for section, once, twice in own.sections():
            yield pa.RecordBatch.from_arrays([pa.array([section]), pa.array([once]), pa.array([twice])], ["section", "once", "twice"])

    def merge(batches):
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for section, once, twice in zip(*(batch[c].to_pylist() for c in ("section", "once", "twice"))):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if section in merged:
                    seen, again = merged[section]
                    merged[section] = [seen | once, again | twice | (seen & once)]
                else:
                    merged[section] = [once, twice]
        for section, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([section]), pa.array([twice.tobytes()])], ["section", "twice"])

    parts = documents.mapInArrow(build, "section long, once binary, twice binary")
    rows = parts.repartition("section").mapInArrow(merge, "section long, twice binary").collect()  # MOST_BITS at most
    out = bytearray(bits // 8)
    for r in rows:
        out[r.section * SECTION_BYTES:r.section * SECTION_BYTES + len(r.twice)] = r.twice
    return bytes(out)


def suspected_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``key`` and line numbers of all keys that may be in two documents."""
    bits = filter_bits(documents)
    shared = documents.sparkSession.sparkContext.broadcast(repeated_filter(documents, bits))

    def run(batches):
        twice = np.frombuffer(shared.value, np.uint8)
        for batch in text_batches(batches):
            rows = [(doc_id, text_hash, key, lines)
                    for doc_id, text_hash, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text")))
                    for key, lines in line_keys(text).items()]
            if not rows:
                continue
            hashes = np.array([xxhash.xxh3_64_intdigest(r[2]) for r in rows], np.uint64)
            kept = [rows[i] for i in np.flatnonzero(all_set(twice, *bit_places(hashes, bits)))]
            if kept:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*kept), kinds)], ["doc_id", "text_hash", "key", "lines"])

    return documents.mapInArrow(run, "doc_id long, text_hash long, key binary, lines array<int>")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Drop each line whose key is in several documents, except in the document of smallest id.

    documents: ``doc_id``, ``text`` and any other columns.  Null text counts as
    one empty line.  Rows with equal ids count as one document, and so do rows
    without an id, which come after all others.  Returns ``row`` (the input row
    as a struct), ``text`` (what is left), ``n_lines`` and ``n_dropped``, one
    row per input row.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    lean = rows.select("doc_id", "text_hash", F.col("text").cast("binary").alias("text"))
    suspects = stored(suspected_lines(lean), "suspected-lines")
    first = stored(
        suspects.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
        .select("key", "first_doc"), "repeated-lines")
    drops = (
        suspects.join(first, "key").where("doc_id > first_doc").select("doc_id", "text_hash", "lines").distinct()
        .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("lines")).alias("dropped"))
    )

    def rewrite(batches):
        for batch in text_batches(batches):
            out = []
            for text, dropped in zip(batch["text"].to_pylist(), batch["dropped"].to_pylist()):
                n_lines = text.count("\n") + 1
                if dropped:
                    gone = set(dropped)
                    text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
                out.append((text, n_lines, len(dropped or ())))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "text", "n_lines", "n_dropped"])

    joined = rows.join(drops.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").select("row", "text", "dropped")
    return joined.mapInArrow(rewrite, row_schema(rows, "text string, n_lines long, n_dropped long"))
