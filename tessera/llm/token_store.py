"""Binary token files: one compressed frame per document, a shared dictionary and an offset index.

A file holds the documents of one range of ids, in ascending order::

    magic | SHA-256 of the dictionary | number of documents
    | document ids | token counts | ends of the frames | frames

A frame is the document's ids as little-endian unsigned 32-bit integers,
compressed alone by zstandard with a dictionary that was trained on serialized
id arrays.  Short documents therefore compress well, and one of them can be
read without decoding its neighbours.  The dictionary lies beside the files.

Files are written and read by Spark only, so any file system that it knows
will do (``common.write_binary``).
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.bpe import codec, text_batches
from tessera.llm.common import read_binary, shown_id, stored, texts, write_binary

MAGIC = b"TOKSTORE"
HEAD = struct.Struct("<8s32sQ")
#: Bytes of frames after which a file ends.
FILE_BYTES = 4 << 20
#: Text that is encoded together.
BATCH_BYTES = 2 << 20
#: The dictionary is trained on this many documents at most, and has this size at most.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 1000, 64 << 10


def train_dictionary(documents: DataFrame, model_json: str, sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A zstandard dictionary from the id arrays of up to ``sample`` documents; empty if they are too few.

    It changes the size of the files and never their content.
    """
    rows = [r.text for r in documents.where(F.length("text").between(1, 20_000)).select("text").limit(sample).collect()]
    ids, ends = codec(model_json).encode(pa.array(rows, pa.string()))
    arrays = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too short for training
        return b""


def pack_file(dictionary: bytes, doc_ids: list[int], counts: list[int], frames: list[bytes]) -> bytes:
    """Bytes of one token file."""
    return b"".join([
        HEAD.pack(MAGIC, hashlib.sha256(dictionary).digest(), len(doc_ids)),
        np.array(doc_ids, "<i8").tobytes(), np.array(counts, "<u8").tobytes(),
        np.cumsum([len(f) for f in frames], dtype="<u8").tobytes(), *frames])


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, data: bytes, dictionary: bytes):
        magic, digest, n = HEAD.unpack_from(data)
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file, or written with another dictionary")
        self.doc_ids, self.counts, self.ends = (np.frombuffer(data, kind, n, HEAD.size + 8 * n * k) for k, kind in enumerate(("<i8", "<u8", "<u8")))
        self.frames = memoryview(data)[HEAD.size + 24 * n:]
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.reader = zstandard.ZstdDecompressor(dict_data=shared)

    def ids(self, at: int) -> bytes:
        """Ids of the document at position ``at``, little-endian unsigned 32-bit."""
        start = int(self.ends[at - 1]) if at else 0
        return self.reader.decompress(self.frames[start:int(self.ends[at])])

    def find(self, doc_id: int) -> list[bytes]:
        """Ids of every document with this id."""
        a, b = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.ids(k) for k in range(a, b)]


def write_tokens(documents: DataFrame, path: str, model_json: str, end_id: int) -> None:
    """Encode every document, append ``end_id`` and write token files below the new folder ``path``.

    documents: ``doc_id``, ``text`` (null: empty); other columns are ignored.
    Null ids come last, and documents with equal ids lie side by side.  An
    empty input writes no token file.
    """
    rows = texts(documents)
    dictionary = train_dictionary(rows, model_json)

    def encode(batches):
        own = codec(model_json)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=1, dict_data=shared)
        for batch in text_batches(batches, most=BATCH_BYTES):
            ids, ends = own.encode(batch["text"])
            frames = [writer.compress(np.append(ids[a:b], end_id).astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends) + 1), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "frame"])

    def pack(batches):
        doc_ids, counts, frames, size = [], [], [], 0
        for batch in batches:
            for doc_id, count, frame in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                frames.append(frame)
                doc_ids.append(doc_id)
                counts.append(count)
                size += len(frame)
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([pack_file(dictionary, doc_ids, counts, frames)])], ["value"])
                    doc_ids, counts, frames, size = [], [], [], 0
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array([pack_file(dictionary, doc_ids, counts, frames)])], ["value"])

    # frames are shuffled instead of texts, and the encoder is not needed any more where files are made
    frames = stored(rows.mapInArrow(encode, "doc_id long, n_tokens long, frame binary"), "frames")
    files = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame").mapInArrow(pack, "value binary")
    write_binary(files, f"{path}/files")
    spark = documents.sparkSession
    spark.createDataFrame([(dictionary,)], "value binary").write.parquet(f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files below ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids`` (binary, little-endian unsigned 32-bit) and ``ids_crc32``, their
    unsigned CRC-32.  Ids that are not selected do not leave their task.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first().value

    def totals(batches):
        for batch in batches:
            files = [TokenFile(c.as_buffer(), dictionary) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array([int(f.counts.sum()) for f in files])], ["path", "total"])

    def documents(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                file = TokenFile(content.as_buffer(), dictionary)
                starts = np.cumsum(file.counts) - file.counts
                for a in range(0, len(starts), 2000):
                    part = slice(a, a + 2000)
                    n = len(starts[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array(file.doc_ids[part]), pa.array(starts[part].astype(np.int64)),
                         pa.array(file.counts[part].astype(np.int64)), pa.array([file.ids(k) for k in range(a, a + n)])],
                        ["path", "doc_id", "within", "n_tokens", "ids"])

    files = read_binary(spark, f"{path}/files")
    # one row per file; file names ascend with the ids that they hold
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "path string, total long").select(
        "path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    rows = files.mapInArrow(documents, "path string, doc_id long, within long, n_tokens long, ids binary").withColumn("ids_crc32", F.crc32("ids"))
    return rows.join(starts, "path").select(
        shown_id(), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids", "ids_crc32")
