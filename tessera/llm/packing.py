"""Best-fit packing of documents into sequences of fixed length, with certified bin counts.

Each partition packs its own pieces by best-fit decreasing.  Dual-feasible
functions give a lower bound of the bins that any packing of these pieces
needs.  Where the count meets the bound, the partition is certified and keeps
its sequences, but for the emptiest one.  Where it does not, it gives up every
sequence with a gap.  The pieces given up meet in fewer partitions, none larger
than before, and are packed again until their partitions can't get fewer.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import codec, text_batches
from tessera.llm.common import shown_id, stored, texts

#: Pieces in a partition of the first round, and partitions whose leftovers meet in one of the next.
PIECES, MERGED = 100_000, 64
PIECE = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"
PIECE_NAMES = [column.split()[0] for column in PIECE.split(", ")]
PIECE_TYPES = [pa.int32() if column.endswith(" int") else pa.int64() for column in PIECE.split(", ")]


def token_pieces(documents: DataFrame, model_json: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of every document's ids, ``end_id`` last; only documents over ``capacity`` are cut.

    Returns ``doc_id``, ``copy`` (tells documents with one id apart), ``piece``,
    ``start`` (the document's ids before it), ``length`` and ``ids_crc32``.
    """

    def run(batches):
        own = codec(model_json)
        for batch in text_batches(batches):
            ids, ends = own.encode(batch["text"])
            rows = []
            for doc_id, copy, a, b in zip(batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), ends, ends[1:]):
                data = np.append(ids[a:b], end_id).astype("<u4")
                for k, start in enumerate(range(0, len(data), capacity)):
                    part = data[start:start + capacity]
                    rows.append((doc_id, copy, k, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    rows = texts(documents).withColumn("copy", F.monotonically_increasing_id())
    return rows.mapInArrow(run, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of every length, and the room left in each bin."""
    bins = np.empty(len(lengths), np.int64)
    room: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a bin with room r exists
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        fits = some >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = open_bins[r].pop()
            if not open_bins[r]:
                some ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        left = r - n
        room[b] = left
        bins[i] = b
        if left:
            open_bins[left].append(b)
            some |= 1 << left
    return bins, np.array(room, np.int64)


def bin_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that every packing needs, by dual-feasible functions.

    For a threshold t up to half the capacity, lengths over ``capacity - t``
    count as a whole bin, those under t as nothing and the others as they are.
    The sum over the capacity is a lower bound for each t (t = 0: plain volume).
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, volume = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    middle = volume[capacity - t] - np.where(t > 0, volume[np.maximum(t - 1, 0)], 0)
    return int(np.max(whole + -(-middle // capacity)))


def _pack_partition(batches, capacity: int, first_id: int, last: bool):
    """Pack one partition; ``sequence_id`` is null for pieces that go on to the next round."""
    rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if rows is None or not rows.num_rows:
        return
    lengths = rows["length"].to_numpy()
    bins, room = best_fit(lengths, capacity)
    kept = np.ones(len(room), bool)
    if not last:
        kept = room == 0 if len(room) > bin_bound(lengths, capacity) else kept
        kept[np.argmax(room)] = kept[np.argmax(room)] and room.max() == 0
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.concatenate([[True], np.diff(bins[order]) > 0])
    offset = np.empty(len(bins), np.int64)
    offset[order] = ends - lengths[order] - np.repeat((ends - lengths[order])[first], np.bincount(bins))
    number = pa.array(first_id + bins, mask=~kept[bins])
    out = rows.append_column("sequence_id", number).append_column("offset", pa.array(offset))
    yield from out.to_batches(max_chunksize=10_000)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and a place in it.

    pieces: ``length`` (1 to ``capacity``) and any columns but ``sequence_id``
    and ``offset``, which are added.  A partition holds only lengths and these
    columns, a few dozen bytes a piece.  An empty input gives no rows.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    parts = max(1, -(-pieces.count() // PIECES))
    rest, packed, step, last = pieces.repartition(parts), [], 0, parts == 1
    while True:
        def run(batches, step=step, last=last):
            first_id = (step << 56) + (TaskContext.get().partitionId() << 32)
            return _pack_partition(batches, capacity, first_id, last)

        done = stored(rest.mapInArrow(run, schema), "packed")
        packed.append(done.where("sequence_id is not null"))
        if last:
            break
        rest = done.where("sequence_id is null").drop("sequence_id", "offset")
        fewer = max(-(-parts // MERGED), -(-rest.count() // PIECES))
        parts, step, last = min(fewer, parts), step + 1, fewer == 1 or fewer >= parts
        rest = rest.repartition(parts)
    out = packed[0]
    for more in packed[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(documents: DataFrame, model_json: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Cut and pack whole documents (null text: empty, so only the end id).

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Rows with equal ids are
    documents of their own.
    """
    pieces = stored(token_pieces(documents, model_json, end_id, capacity), "pieces")
    return pack(pieces, capacity).select(
        shown_id(), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
