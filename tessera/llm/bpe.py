"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A word starts as its UTF-8 bytes.  Every adjacent pair has a rank in the merge
table, and the leaves of a segment tree hold those ranks.  The root therefore
names the leftmost pair of lowest rank; merging it changes three leaves, which
takes a logarithmic number of node updates.  Merging stops when no pair of the
word is in the table.

Words are independent, so the trees of many words of a similar length advance
together, one merge each per step, as NumPy arrays.  A batch encodes every
distinct word once and then copies its ids to all places where it occurs.
Memory follows the batch, not the vocabulary of the corpus.

The codec reads the JSON file of a ``tokenizers`` BPE model that lower-cases,
drops white space, splits by the usual contraction/letter/number/other pattern
and marks word ends, and gives the same ids as that library.  The library's
Unicode tables may be newer than Python's: it encodes the words that hold
characters which Python does not know.
"""

from __future__ import annotations

import functools
import json
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
NONE = np.iinfo(np.int64).max
#: Words whose trees advance together hold this many symbols at most.
BLOCK_SYMBOLS = 1 << 18
#: Texts encoded together hold this many bytes at most, unless one text is longer.
BATCH_BYTES = 8 << 20
SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number, other, or unknown to this Python's Unicode tables."""
    kinds = {"L": LETTER, "N": NUMBER}
    names = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    out = np.fromiter((UNKNOWN if name == "Cn" else kinds.get(name[0], OTHER) for name in names), np.int8)
    out[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return out


def take_lists(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``index`` of the lists that ``offsets`` cuts from ``values``, as values and offsets."""
    lengths = offsets[index + 1] - offsets[index]
    ends = np.cumsum(lengths)
    moved = np.repeat(offsets[index] - (ends - lengths), lengths)
    return values[moved + np.arange(len(moved))], np.concatenate([[0], ends]).astype(np.int64)


class Codec:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, model_json: str):
        self.model_json = model_json
        spec = json.loads(model_json)
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.none = max([*vocab.values(), *self.added.values()]) + 1  # stands where no symbol is
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + WORD_END] for c in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * (self.none + 1) + vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        names = dict.fromkeys(range(self.none), "") | {i: t for t, i in (vocab | self.added).items()}
        self.names = pa.array([names[i] for i in range(self.none)], pa.large_string())

    # -- merging -------------------------------------------------------------

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def _merge_block(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (padded with ``none``; the width is a power of two) to the end."""
        rows, width = symbols.shape
        line = width + 1  # one more slot, which is never a symbol, ends the list on either side
        sym = np.full((rows, line), self.none)
        sym[:, :width] = symbols
        slots = np.arange(line)
        after = np.tile(np.minimum(slots + 1, width), (rows, 1)).ravel()
        before = np.tile(np.where(slots == 0, width, slots - 1), (rows, 1)).ravel()
        tree = np.full((rows, 2 * width), NONE)
        rank = self._pair_ranks(sym[:, :-1].ravel(), sym[:, 1:].ravel()).reshape(rows, width)
        tree[:, width:] = np.where(rank == NONE, NONE, rank * width + slots[:width])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        sym, tree, open_rows = sym.ravel(), tree.ravel(), np.arange(rows)
        while True:
            root = tree[open_rows * 2 * width + 1]
            open_rows, root = open_rows[root != NONE], root[root != NONE]
            if not len(root):
                return sym.reshape(rows, line)[:, :width]
            base, node = open_rows * line, open_rows * 2 * width
            at = root % width
            gone = after[base + at]
            right = after[base + gone]
            left = before[base + at]
            sym[base + at] = self.merged[root // width]
            sym[base + gone] = self.none
            after[base + at] = right
            before[base + right] = at
            left_leaf = np.where(left == width, at, left)
            begins = np.concatenate([left_leaf, at])
            both = np.concatenate([base, base])
            rank = self._pair_ranks(sym[both + begins], sym[both + after[both + begins]])
            leaves = np.concatenate([begins, gone]) + width
            nodes = np.concatenate([node, node, node])
            tree[nodes + leaves] = np.concatenate([np.where(rank == NONE, NONE, rank * width + begins), np.full(len(gone), NONE)])
            while leaves[0] > 1:
                tree[nodes + leaves // 2] = np.minimum(tree[nodes + leaves], tree[nodes + (leaves ^ 1)])
                leaves = leaves // 2

    def merge_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that ``offsets`` cuts from the bytes ``data``, as values and offsets."""
        lengths = np.diff(offsets)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        counts = np.ones(len(lengths), np.int64)
        width = np.where(lengths > 1, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64), 1)
        done = [(np.flatnonzero(width == 1), symbols[offsets[:-1][width == 1]])]
        for w in np.unique(width[width > 1]):
            words = np.flatnonzero(width == w)
            for own in np.array_split(words, max(1, len(words) * int(w) // BLOCK_SYMBOLS)):
                slot = np.arange(w)
                inside = slot < lengths[own, None]
                block = np.where(inside, symbols[np.minimum(offsets[own, None] + slot, len(symbols) - 1)], self.none)
                block = self._merge_block(block)
                kept = block != self.none
                counts[own] = kept.sum(axis=1)
                done.append((own, block[kept]))
        ends = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(ends[-1], np.uint32)
        for own, ids in done:
            n = counts[own]
            out[np.repeat(ends[own] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
        return out, ends

    # -- words ---------------------------------------------------------------

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without plain white space, as values and offsets."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(chunks)], pa.int32()), chunks), pa.scalar(" ", chunks.type))
        text = unicodedata.normalize("NFC", joined[0].as_py()).replace("Σ", "σ").lower()
        if not text:
            return np.empty(0, np.uint32), np.zeros(len(chunks) + 1, np.int64)
        raw = np.frombuffer(text.encode(), np.uint8)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = character_classes()[code]
        starts = np.concatenate([[True], kind[1:] != kind[:-1]]) | (kind == NUMBER)
        near = np.concatenate([code, [32, 32, 32]])
        n1, n2 = near[1:-2], near[2:-1]
        quote = np.flatnonzero((code == ord("'")) & starts)
        n1, n2 = n1[quote], n2[quote]
        two = quote[np.isin(n1, [ord(c) for c in "stmd"])]
        three = quote[(np.isin(n1, [ord("r"), ord("v")]) & (n2 == ord("e"))) | ((n1 == ord("l")) & (n2 == ord("l")))]
        starts = np.concatenate([starts, [True] * 3])
        starts[np.concatenate([two + 1, three + 1, three + 2])] = False
        starts[np.concatenate([two + 2, three + 3])] = True
        starts = starts[: len(code)] & (kind != SPACE)
        # a chunk ends at the plain spaces put in above
        chunk = np.cumsum(code == 32)[starts]
        size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        solid = np.repeat(kind != SPACE, size)
        begin = (np.cumsum(np.where(kind != SPACE, size, 0)) - size)[starts]
        data = raw[solid]
        offsets = np.concatenate([begin, [len(data)]]).astype(np.int64)
        if not len(begin):
            return np.empty(0, np.uint32), np.zeros(len(chunks) + 1, np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        unique = coded.dictionary
        own = np.frombuffer(unique.buffers()[1], np.int64)[: len(unique) + 1]
        ids, ends = self.merge_words(np.frombuffer(unique.buffers()[2], np.uint8)[: own[-1]], own)
        ids, ends = take_lists(ids, ends, coded.indices.to_numpy())
        first = np.searchsorted(chunk, np.arange(len(chunks) + 1))
        return ids, ends[first]

    @functools.cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.model_json)

    def _unknown(self, chunks: pa.Array) -> np.ndarray:
        """Whether each chunk holds a character that this Python does not know."""
        out = np.zeros(len(chunks), bool)
        wide = np.flatnonzero(pc.not_equal(pc.binary_length(chunks), pc.utf8_length(chunks)).to_numpy(zero_copy_only=False))
        if len(wide):
            code = np.frombuffer(" ".join(chunks.take(pa.array(wide)).to_pylist()).encode("utf-32-le"), np.uint32)
            out[wide[np.cumsum(code == 32)[character_classes()[code] == UNKNOWN]]] = True
        return out

    def _encode_added(self, chunk: str) -> np.ndarray:
        """Ids of a chunk that holds the text of special tokens: the leftmost, longest ones count."""
        plain = lambda part: self._encode_chunks(pa.array([part], pa.large_string()))[0]
        out, rest = [], chunk
        while found := min(((rest.find(t), -len(t), t) for t in self.added if t in rest), default=None):
            at, _, token = found
            out += [plain(rest[:at]), [self.added[token]]]
            rest = rest[at + len(token):]
        return np.concatenate([*out, plain(rest)]).astype(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text (null: none) as one array, and the offset where each text's ids start."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        chunks = coded.dictionary
        if not len(chunks):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        special = np.zeros(len(chunks), bool)
        for token in self.added:
            special |= pc.match_substring(chunks, token).to_numpy(zero_copy_only=False)
        unknown = self._unknown(chunks)
        special |= unknown
        ids, ends = self._encode_chunks(pc.if_else(pa.array(special), "", chunks) if special.any() else chunks)
        if special.any():
            by_library = lambda chunk: np.array(self.library.encode(chunk, add_special_tokens=False).ids, np.uint32)
            extra = {i: (by_library if unknown[i] else self._encode_added)(chunks[i].as_py()) for i in np.flatnonzero(special)}
            parts = [extra.get(i, ids[ends[i]:ends[i + 1]]) for i in range(len(chunks))]
            ids, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        ids, ends = take_lists(ids, ends, coded.indices.to_numpy())
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Text of each list of ids: the names of its tokens, special ones too, joined by spaces."""
        names = self.names.take(pa.array(ids.astype(np.int64)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names), pa.scalar(" ", pa.large_string()))


@functools.lru_cache(maxsize=2)
def codec(model_json: str) -> Codec:
    """One codec per Python process and vocabulary."""
    return Codec(model_json)


def read_model(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON text of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that their texts hold ``most`` bytes at most, or are one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def round_trip(documents: DataFrame, model_json: str) -> DataFrame:
    """Encode and decode every text.

    documents: ``doc_id``, ``text`` (null counts as empty); other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_tokens``,
    ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``.
    """

    def run(batches):
        own = codec(model_json)
        for batch in text_batches(batches):
            ids, ends = own.encode(batch["text"])
            raw = ids.astype("<u4").tobytes()
            decoded = own.decode(ids, ends)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(ends)), pa.array([raw[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                 decoded.cast(pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")
