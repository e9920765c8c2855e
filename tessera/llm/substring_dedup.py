"""Removal of long byte strings that an earlier document holds, by prefix-free parsing.

A rolling hash puts a trigger wherever the next few bytes hash to zero, and
triggers cut each document into phrases.  A phrase reaches ``length - 1`` bytes
past the next trigger, so every string of ``length`` bytes lies inside the one
phrase that it starts in.  Triggers depend on the text alone: repeated text is
cut alike and gives equal phrases.

The parse lists the phrases of every document.  A phrase that an earlier
document has goes as a whole, which deals with most of highly repetitive text.
The others form the dictionary, each phrase once, with the first document
that holds it.  Sorting the dictionary's suffixes brings equal strings of
``length`` bytes together; with the parse's first documents, this order of the
dictionary is the order of the corpus as far as these strings need it.

Most suffixes are unlike any other, and those are never sorted.  Equal strings
share the smallest hash among their ``seed`` byte substrings.  Documents first
exchange these hashes, four bytes each, and only strings whose hash occurs in
two documents go on to the suffix sort, which compares the bytes themselves.

All strings of one hash are sorted in one task.  Around a line or passage that
very many documents share they would not fit, so strings of a crowded hash are
dealt by their own 128-bit hashes instead and compared like phrases.

The documents are stored once, in buckets by row number.  All later joins then
move the short side only.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import text_batches
from tessera.llm.common import shown_id, stored, texts
from tessera.session import scratch_path

LENGTH, TRIGGER, SEED = 50, 16, 24
#: Mean distance of two triggers in bytes.
PHRASE = 128
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Runs of strings with one seed hash that are sorted together; each takes about four kilobytes there.
CROWD = 10_000
#: Bytes of text for each task that sorts strings, so that its memory does not grow with the input.
TASK_BYTES = 64 << 20
#: Rows of single strings sent at once.
ROWS = 100_000
#: Bytes of text handled together; hashes take about forty times as much memory.
BATCH = 2 << 20


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on, by doubling."""
    own = (data.astype(np.uint64) + np.uint64(1)) * MIX
    own ^= own >> np.uint64(29)
    out, done, have, factor = None, 0, 1, np.array([FACTOR])  # an array wraps around without a warning
    while True:
        if width & have:
            if out is None:
                out = own
            else:
                n = len(own) - done
                out = out[:n] * factor + own[done:done + n]
            done += have
        if done == width:
            return (out ^ (out >> np.uint64(31))) * MIX
        own = own[:-have] * factor + own[have:]
        factor, have = factor * factor, 2 * have


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each position on."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the batch's texts and the offset of each text."""
    text = batch["text"].cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def phrase_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start in the joined texts, and the text of each; texts under ``length`` bytes have none."""
    hashes = rolling_hashes(data, TRIGGER) if len(data) >= TRIGGER else np.empty(0, np.uint64)
    triggers = np.flatnonzero((hashes >> np.uint64(40)) % np.uint64(PHRASE) == 0)
    long = offsets[:-1][np.diff(offsets) >= length]
    starts = np.union1d(triggers, long)
    own = np.searchsorted(offsets, starts, "right") - 1
    held = starts <= offsets[own + 1] - length
    return starts[held], own[held]


def parse(documents: DataFrame, length: int) -> DataFrame:
    """The phrases of every document: ``phrase`` (128-bit hash), ``doc_id``, ``no``, ``start``, ``size`` (strings that start in it)."""

    def run(batches):
        for batch in text_batches(batches, most=BATCH):
            data, offsets = joined_texts(batch)
            starts, own = phrase_starts(data, offsets, length)
            if not len(starts):
                continue
            last = offsets[own + 1] - length + 1
            ends = np.minimum(np.append(starts[1:], len(data)), last)
            view = memoryview(np.ascontiguousarray(data))
            names = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), (ends + length - 1).tolist())]
            own = pa.array(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), batch["doc_id"].take(own), batch["no"].take(own), pa.array(starts - offsets[own.to_numpy()]), pa.array(ends - starts)],
                ["phrase", "doc_id", "no", "start", "size"])

    return documents.mapInArrow(run, "phrase binary, doc_id long, no long, start long, size long")


def phrase_spans(known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and text of all phrases listed for the texts of a batch."""
    spans = known.flatten()
    counts = np.array([len(x) if x is not None else 0 for x in known.to_pylist()]) if len(spans) else np.zeros(len(known), int)
    start, size = (spans.field(k).to_numpy() if len(spans) else np.empty(0, np.int64) for k in (0, 1))
    return start, size, np.repeat(np.arange(len(known)), counts)


def string_seeds(data: np.ndarray, offsets: np.ndarray, known: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and smallest seed hash of each string of the dictionary: those outside phrases that earlier documents have."""
    if len(data) < length:
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    seeds = smallest(rolling_hashes(data, SEED), length - SEED + 1)
    open_strings = np.zeros(len(seeds) + 1, np.int32)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    np.add.at(open_strings, np.minimum(offsets[:-1], len(seeds)), 1)
    np.add.at(open_strings, np.minimum(ends, len(seeds)), -1)
    a, n, own = phrase_spans(known)
    np.add.at(open_strings, offsets[own] + a, -1)
    np.add.at(open_strings, offsets[own] + a + n, 1)
    starts = np.flatnonzero(np.cumsum(open_strings[:-1]) > 0)
    return starts, np.searchsorted(offsets, starts, "right") - 1, seeds[starts] * MIX


def run_starts(*values: np.ndarray) -> np.ndarray:
    """Positions where any of the arrays changes."""
    change = np.zeros(len(values[0]), bool)
    change[:1] = True
    for v in values:
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def short(seeds: np.ndarray) -> np.ndarray:
    """The four bytes that stand for a seed hash within its task."""
    return (seeds >> np.uint64(32)).astype(np.uint32)


def by_task(seeds: np.ndarray, tasks: int):
    """Task number and positions of the seeds that it gets."""
    task = ((seeds & np.uint64(0xFFFFFFFF)) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    edges = np.searchsorted(task[order], np.arange(tasks + 1))
    for k in range(tasks):
        if edges[k] < edges[k + 1]:
            yield k, order[edges[k]:edges[k + 1]]


def crowd_names(seeds: np.ndarray, tasks: int) -> np.ndarray:
    """Task and short hash of each seed in one number, which tells apart what ``repeated_seeds`` counts apart."""
    return (seeds & np.uint64(0xFFFFFFFF)) % np.uint64(tasks) << np.uint64(32) | seeds >> np.uint64(32)


def listed(names: np.ndarray, own: np.ndarray, lists: list[list[bytes] | None]) -> np.ndarray:
    """Which strings, each of the text ``own``, have their name in the lists of that text."""
    wanted = np.zeros(len(names), bool)
    edges = np.searchsorted(own, np.arange(len(lists) + 1))
    for at, some in enumerate(lists):
        if some:
            part = slice(edges[at], edges[at + 1])
            wanted[part] = np.isin(names[part], np.frombuffer(b"".join(some), names.dtype))
    return wanted


def repeated_seeds(documents: DataFrame, length: int, tasks: int) -> DataFrame:
    """``no``, ``seeds`` and ``crowded``: for each document, the hashes that another document has too.

    ``seeds`` has the short hashes of up to ``CROWD`` runs of strings, ``crowded`` the names of the others.
    """
    most, widest = CROWD, length - SEED + 1

    def send(batches):
        for batch in text_batches(batches, most=BATCH):
            data, offsets = joined_texts(batch)
            _, own, seeds = string_seeds(data, offsets, batch["known"], length)
            first = run_starts(own, seeds) if len(own) else np.empty(0, int)
            # a run is longer than this only in periodic text; it then counts as several
            first = np.repeat(first, -(-np.diff(np.append(first, len(own))) // widest))
            own, seeds, no = own[first], seeds[first], batch["no"].to_numpy()
            for task, part in by_task(seeds, tasks):
                yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([no[own[part]].tobytes()]), pa.array([short(seeds[part]).tobytes()])], ["task", "nos", "seeds"])

    def meet(batches):
        parts = [(t, a.as_buffer(), b.as_buffer()) for batch in batches for t, a, b in zip(batch["task"].to_pylist(), batch["nos"], batch["seeds"])]
        for task in {t for t, _, _ in parts}:
            no = np.concatenate([np.frombuffer(a, np.int64) for t, a, _ in parts if t == task])
            seed = np.concatenate([np.frombuffer(b, np.uint32) for t, _, b in parts if t == task])
            order = np.argsort(seed, kind="stable")
            no, seed = no[order], seed[order]
            first = run_starts(seed)
            several = np.minimum.reduceat(no, first) < np.maximum.reduceat(no, first)
            size = np.diff(np.append(first, len(seed)))
            for crowded in (False, True):
                held = np.repeat(several & ((size > most) == crowded), size)
                if not held.any():
                    continue
                nos, names = no[held], seed[held]
                order = np.lexsort((names, nos))
                nos, names = nos[order], names[order]
                once = run_starts(nos, names)
                nos, names = nos[once], names[once]
                if crowded:
                    names = np.uint64(task) << np.uint64(32) | names.astype(np.uint64)
                edges = np.append(run_starts(nos), len(nos))
                for a in range(0, len(edges) - 1, 10_000):
                    part = edges[a:a + 10_001]
                    lists = pa.array([names[x:y].tobytes() for x, y in zip(part, part[1:])])
                    none = pa.nulls(len(lists), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(nos[part[:-1]]), none if crowded else lists, lists if crowded else none], ["no", "seeds", "crowded"])

    sent = documents.mapInArrow(send, "task long, nos binary, seeds binary")
    return sent.repartition(tasks, "task").mapInArrow(meet, "no long, seeds binary, crowded binary")


def repeated_strings(documents: DataFrame, length: int, tasks: int) -> DataFrame:
    """``no`` and ``starts``: strings of the dictionary that a document of smaller id has too.

    Each task sorts the suffixes that it gets by their first ``length`` bytes.
    """

    def send(batches):
        for batch in text_batches(batches, most=BATCH):
            data, offsets = joined_texts(batch)
            starts, own, seeds = string_seeds(data, offsets, batch["known"], length)
            wanted = listed(short(seeds), own, batch["seeds"].to_pylist())
            starts, own, seeds = starts[wanted], own[wanted], seeds[wanted]
            if not len(starts):
                continue
            # neighbouring strings with one seed travel as one piece of text
            first = run_starts(seeds, own, starts - np.arange(len(starts)))
            size = np.diff(np.append(first, len(starts)))
            begin, own = starts[first], own[first]
            doc, no = batch["doc_id"].to_numpy()[own], batch["no"].to_numpy()[own]
            for task, part in by_task(seeds[first], tasks):
                text = b"".join(data[a:a + n + length - 1].tobytes() for a, n in zip(begin[part].tolist(), size[part].tolist()))
                numbers = np.stack([size[part], begin[part] - offsets[own[part]], doc[part], no[part]]).astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([text]), pa.array([numbers.tobytes()])], ["task", "text", "pieces"])

    def sort(batches):
        parts = [(t, a.as_py(), b.as_py()) for batch in batches for t, a, b in zip(batch["task"].to_pylist(), batch["text"], batch["pieces"])]
        for task in {t for t, _, _ in parts}:
            data = np.frombuffer(b"".join(a for t, a, _ in parts if t == task), np.uint8)
            size, start, doc, no = np.concatenate([np.frombuffer(b, "<i8").reshape(4, -1) for t, _, b in parts if t == task], axis=1)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            places = np.repeat(np.cumsum(size + length - 1) - (size + length - 1), size) + within
            suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[places].view(f"S{length}").ravel()
            order = np.argsort(suffixes)  # the suffix array, as deep as it has to be
            suffixes = suffixes[order]
            piece = np.repeat(np.arange(len(size)), size)[order]
            first = run_starts(suffixes)
            earliest = np.repeat(np.minimum.reduceat(doc[piece], first), np.diff(np.append(first, len(piece))))
            gone = doc[piece] > earliest
            no_gone, at = no[piece][gone], (start[piece] + within[order])[gone]
            order = np.lexsort((at, no_gone))
            no_gone, at = no_gone[order], at[order]
            edges = np.append(run_starts(no_gone), len(at)) if len(at) else np.zeros(1, int)
            for a in range(0, len(edges) - 1, 10_000):
                part = edges[a:a + 10_001]
                yield pa.RecordBatch.from_arrays([pa.array(no_gone[part[:-1]]), pa.array([at[x:y].astype("<i8").tobytes() for x, y in zip(part, part[1:])])], ["no", "starts"])

    sent = documents.mapInArrow(send, "task long, text binary, pieces binary")
    return sent.repartition(tasks, "task").mapInArrow(sort, "no long, starts binary")


def held_earlier(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The rows whose ``key`` a document of smaller id has too."""
    first = stored(
        rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").drop("last_doc"), name)
    return rows.join(first, key).where("doc_id > first_doc")


def crowded_strings(documents: DataFrame, length: int, tasks: int) -> DataFrame:
    """``no`` and ``starts`` like ``repeated_strings``, for the strings whose seeds are ``crowded``."""

    def send(batches):
        for batch in text_batches(batches, most=BATCH):
            data, offsets = joined_texts(batch)
            starts, own, seeds = string_seeds(data, offsets, batch["known"], length)
            wanted = listed(crowd_names(seeds, tasks), own, batch["crowded"].to_pylist())
            starts, own = starts[wanted], own[wanted]
            view = memoryview(np.ascontiguousarray(data))
            for k in range(0, len(starts), ROWS):
                at, text = starts[k:k + ROWS], own[k:k + ROWS]
                names = [xxhash.xxh3_128_digest(view[a:a + length]) for a in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), batch["doc_id"].take(pa.array(text)), batch["no"].take(pa.array(text)), pa.array(at - offsets[text])], ["string", "doc_id", "no", "start"])

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["no"], pa.array([x.values.to_numpy().astype("<i8").tobytes() for x in batch["starts"]], pa.binary())], ["no", "starts"])

    strings = stored(documents.mapInArrow(send, "string binary, doc_id long, no long, start long"), "crowded-strings")
    return held_earlier(strings, "string", "repeated-crowded-strings").groupBy("no").agg(F.collect_list("start").alias("starts")).mapInArrow(pack, "no long, starts binary")


def removed_bytes(size: int, phrases: list[dict] | None, starts: list[bytes] | None, length: int) -> np.ndarray:
    """Which bytes of a text are covered by strings of known phrases and by single strings."""
    cover = np.zeros(size + 1, np.int64)
    for span in phrases or ():
        cover[span["start"]] += 1
        cover[span["start"] + span["size"] + length - 1] -= 1
    if starts:
        a = np.frombuffer(b"".join(starts), "<i8")
        np.add.at(cover, a, 1)
        np.add.at(cover, a + length, -1)
    return np.cumsum(cover[:-1]) > 0


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts in a document of smaller id.

    documents: ``doc_id``, ``text`` (null: empty), taken as UTF-8; other columns
    are ignored.  Strings never cross documents and are judged on the input.
    Documents with equal ids do not count against each other; those without an
    id come last.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary, the
    remaining bytes).
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts(documents).select("doc_id", F.monotonically_increasing_id().alias("no"), F.col("text").cast("binary").alias("text"))
    name = f"documents_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, "no").format("parquet").option("path", scratch_path(spark, "documents")).saveAsTable(name)
    table = spark.table(name)
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(buckets, -(-size // TASK_BYTES))

    phrases = stored(parse(table, length), "parse")
    known = stored(
        held_earlier(phrases, "phrase", "repeated-phrases")
        .groupBy("no").agg(F.collect_list(F.struct("start", "size")).alias("known")), "known-phrases")
    dictionary = table.join(known.hint("shuffle_hash"), "no", "left")
    shared = stored(repeated_seeds(dictionary, length, tasks), "repeated-seeds")
    seeds = shared.where("seeds IS NOT NULL").groupBy("no").agg(F.collect_list("seeds").alias("seeds"))
    strings = stored(repeated_strings(dictionary.join(seeds.hint("shuffle_hash"), "no", "left"), length, tasks), "repeated-strings")
    crowds = shared.where("crowded IS NOT NULL")
    if not crowds.isEmpty():
        crowded = crowds.groupBy("no").agg(F.collect_list("crowded").alias("crowded"))
        strings = strings.union(stored(crowded_strings(dictionary.join(crowded.hint("shuffle_hash"), "no"), length, tasks), "repeated-strings-of-crowds"))
    starts = strings.groupBy("no").agg(F.collect_list("starts").alias("starts"))

    def cut(batches):
        for batch in text_batches(batches, most=BATCH):
            out = []
            for text, phrases, starts in zip(*(batch[c].to_pylist() for c in ("text", "known", "starts"))):
                if not phrases and not starts:
                    out.append((len(text), 0, 0, text))
                    continue
                gone = removed_bytes(len(text), phrases, starts, length)
                runs = int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                out.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = dictionary.join(starts.hint("shuffle_hash"), "no", "left").select("doc_id", "text", "known", "starts")
    result = joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn("doc_id", shown_id())
    spark.sql(f"DROP TABLE {name}")  # only the name; the plan has found the files, which lie in the checkpoint folder
    return result
