"""Encoding, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe, packing, token_store
from tessera.llm.common import read_binary
from tessera.session import scratch_path
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def library():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: own.encode(text or "", add_special_tokens=False).ids, lambda ids: own.decode(ids, skip_special_tokens=False)


def raw(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def by_last(rows):
    """Rows sorted by id, those without one last."""
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, str(r[1:])))


def test_round_trip_equals_the_library(spark, library):
    encode, decode = library
    extra = ["''s .'s 's's 'll're", "<|ENDOFTEXT|><|endoftext|>x", "ΣΑΣ İ á", "\x1c!\x1c \x85a\xa0b", "\0"]
    texts = odd_texts() + list(enumerate(extra, 100))
    got = [(r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in bpe.round_trip(documents(spark, texts), bpe.read_model()).collect()]
    expected = [(i, len(encode(t)), raw(encode(t)), decode(encode(t))) for i, t in texts]
    assert by_last(got) == by_last(expected)


def test_every_character_has_the_library_s_ids(library):
    encode, _ = library
    codes = [c for c in range(1, 0x40000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"{chr(c)} a{chr(c)}1" for c in codes[k:k + 50]) for k in range(0, len(codes), 50)]
    ids, ends = bpe.codec(bpe.read_model()).encode(pa.array(texts))
    assert [texts[k] for k in range(len(texts)) if ids[ends[k]:ends[k + 1]].tolist() != encode(texts[k])] == []


def test_token_files_hold_all_ids_in_order(spark, library):
    encode, _ = library
    path = scratch_path(spark, "test-tokens")
    token_store.write_tokens(documents(spark), path, bpe.read_model(), end_id=2)
    got = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert by_last((r.doc_id, bytes(r.ids)) for r in got) == by_last((i, raw([*encode(t), 2])) for i, t in odd_texts())
    start = 0
    for before, row in zip([None, *got], got):
        assert row.start == start and row.n_tokens == len(row.ids) // 4
        assert before is None or row.doc_id is None or before.doc_id <= row.doc_id
        start += row.n_tokens


def test_one_document_of_a_token_file(spark, library):
    encode, _ = library
    path = scratch_path(spark, "test-tokens")
    token_store.write_tokens(documents(spark), path, bpe.read_model(), end_id=2)
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().value)
    files = [token_store.TokenFile(bytes(r.content), dictionary) for r in read_binary(spark, f"{path}/files").collect()]
    texts = dict(odd_texts())
    assert [ids for f in files for ids in f.find(27)] == [raw([*encode(texts[27]), 2])]
    with pytest.raises(ValueError):
        token_store.TokenFile(bytes(read_binary(spark, f"{path}/files").first().content), b"another")


@pytest.mark.parametrize("pieces, spare", [(100_000, 1), (20, 4)])
def test_packing_keeps_every_token(spark, library, monkeypatch, pieces, spare):
    monkeypatch.setattr(packing, "PIECES", pieces)
    encode, _ = library
    rows = packing.pack_documents(documents(spark), bpe.read_model(), end_id=0, capacity=256).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 256
    sizes = [len(encode(t)) + 1 for _, t in odd_texts()]
    assert sum(r.length for r in rows) == sum(sizes) and len(rows) == sum(-(-n // 256) for n in sizes)
    lengths = np.array([r.length for r in rows])
    assert len(places) <= packing.bin_bound(lengths, 256) + spare
    pieces = lambda t: [ids[k:k + 256] for ids in [[*encode(t), 0]] for k in range(0, len(ids), 256)]
    expected = Counter((i, n, 256 * n, len(ids), zlib.crc32(raw(ids))) for i, t in odd_texts() for n, ids in enumerate(pieces(t)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected


def test_bound_and_best_fit():
    rng = np.random.default_rng(1)
    for top in (100, 60, 30):
        lengths = rng.integers(1, top + 1, 500)
        bins, room = packing.best_fit(lengths, 100)
        assert (np.bincount(bins, lengths) == 100 - room).all() and (room >= 0).all()
        assert packing.bin_bound(lengths, 100) <= len(room)
    assert packing.bin_bound(np.array([60, 60, 60, 40]), 100) == 3
    assert packing.bin_bound(np.array([51, 51, 51]), 100) == 3


def test_empty_tables(spark):
    none, path = documents(spark, []), scratch_path(spark, f"test-{uuid.uuid4().hex}")
    assert bpe.round_trip(none, bpe.read_model()).count() == 0
    assert packing.pack_documents(none, bpe.read_model()).count() == 0
    token_store.write_tokens(none, path, bpe.read_model(), end_id=2)
    assert token_store.read_tokens(spark, path).count() == 0
