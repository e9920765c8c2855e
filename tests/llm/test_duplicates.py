"""Repeated strings, repeated lines and near duplicates against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import xxhash

from tessera.llm import line_dedup, simhash, substring_dedup
from tessera.llm.components import connected_components
from tests.llm.rows import documents, odd_texts, sentence

LAST = 2**63 - 1
known = lambda i: LAST if i is None else i
in_order = lambda rows: sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_repeated_strings(spark, monkeypatch):
    texts = odd_texts() + [(50, "ab" * 100), (51, "x" + "ab" * 40), (52, "q" * 49), (53, "q" * 49)]
    raw = [(known(i), (t or "").encode()) for i, t in texts]
    first: dict[bytes, int] = {}
    for i, data in raw:
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], LAST))
    expected = []
    for (i, _), (own, data) in zip(texts, raw):
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < own:
                gone[k:k + 50] = True
        runs = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        expected.append((i, len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone])))
    assert any(e[2] for e in expected)
    for crowd in (substring_dedup.CROWD, 2):
        monkeypatch.setattr(substring_dedup, "CROWD", crowd)
        rows = substring_dedup.remove_repeated_strings(documents(spark, texts)).collect()
        assert in_order((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == in_order(expected)


def test_strings_around_a_common_line_are_not_sorted_in_one_task(spark, monkeypatch):
    rng, most = random.Random(13), 20
    line = sentence(rng, 12)
    texts = [(k, f"{sentence(rng, 20)}\n{line}\n{sentence(rng, 20)}") for k in range(200)]
    sorted_together, sort = [], substring_dedup.repeated_strings

    def watched(documents, length, tasks):
        lists = [b"".join(r.seeds or []) for r in documents.select("seeds").collect()]
        holders = Counter(x for own in lists for x in set(np.frombuffer(own, np.uint32).tolist()))
        sorted_together.append(max(holders.values(), default=0))
        return sort(documents, length, tasks)

    monkeypatch.setattr(substring_dedup, "repeated_strings", watched)
    monkeypatch.setattr(substring_dedup, "CROWD", most, raising=False)
    rows = substring_dedup.remove_repeated_strings(documents(spark, texts)).collect()
    assert sorted_together[0] <= most
    assert all((r.n_removed >= len(line)) == (r.doc_id > 0) for r in rows)


def test_more_text_is_sorted_by_more_tasks_and_no_table_is_left(spark, monkeypatch):
    rng, used, sort = random.Random(17), [], substring_dedup.repeated_strings
    monkeypatch.setattr(substring_dedup, "TASK_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "repeated_strings", lambda rows, length, tasks: used.append(tasks) or sort(rows, length, tasks))
    for n in (100, 200):
        texts = [(k, sentence(rng, 60)) for k in range(n)]
        rows = substring_dedup.remove_repeated_strings(documents(spark, [*texts, (999, texts[0][1])]))
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("documents_")]
        assert {r.doc_id for r in rows.collect() if r.n_removed} == {999}
    assert 1.8 * used[0] < used[1] < 2.2 * used[0] and used[0] > 8


def test_rolling_hashes_depend_on_their_bytes_only():
    data = np.frombuffer(b"0123456789" * 20, np.uint8)
    for width in (1, 7, 16, 24, 50):
        hashes = substring_dedup.rolling_hashes(data, width)
        assert len(hashes) == len(data) - width + 1
        assert (hashes[10:] == hashes[:-10]).all() and len(set(hashes.tolist())) == 10
    values = np.random.default_rng(1).integers(0, 99, 50)
    for width in (1, 2, 5, 8, 27):
        assert substring_dedup.smallest(values, width).tolist() == [values[k:k + width].min() for k in range(51 - width)]


def test_repeated_lines(spark):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders: dict[str, int] = {}
    for i, t in odd_texts():
        for line in (t or "").split("\n"):
            holders[key(line)] = min(known(i), holders.get(key(line), LAST))
    expected = []
    for i, t in odd_texts():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holders[key(x)] == known(i)]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    rows = line_dedup.drop_repeated_lines(documents(spark)).select("row.doc_id", "text", "n_lines", "n_dropped").collect()
    assert in_order(map(tuple, rows)) == in_order(expected)
    assert any(e[3] for e in expected)


def test_merged_filters_miss_no_repeat():
    rng = np.random.default_rng(5)
    a, b = (rng.integers(0, 2**63, 500).astype(np.uint64) for _ in range(2))
    b[:50] = a[:50]
    filters = [line_dedup.LineFilters(8 * line_dedup.SECTION_BYTES) for _ in range(2)]
    for own, hashes in zip(filters, (a, b)):
        own.add(hashes)
    twice = filters[0].twice | filters[1].twice | (filters[0].once & filters[1].once)
    held = line_dedup.all_set(twice, *line_dedup.bit_places(a, filters[0].bits))
    assert held[:50].all() and held[50:].mean() < 0.05


def brute_prints(texts):
    out = []
    for _, t in texts:
        words = re.findall("[^\x20\x09-\x0D]+", lower(t or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        out.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    return out


def brute_roots(prints, distance):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_filters_of_full_size_take_little_memory():
    tracemalloc.start()
    own = line_dedup.LineFilters(line_dedup.MOST_BITS)
    own.add(np.random.default_rng(2).integers(0, 2**64, 200_000, np.uint64))
    sections = sum(len(once) for _, once, _ in own.sections())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6 and sections == line_dedup.MOST_BITS // 8


def test_lines_of_tables_with_odd_column_names(spark):
    table = spark.createDataFrame([(1, "a repeated line", 5), (2, "a repeated line\nown", 6)], "doc_id long, text string, `my col` int")
    assert sorted((r.row["my col"], r.text) for r in line_dedup.drop_repeated_lines(table).collect()) == [(5, "a repeated line"), (6, "own")]


def test_near_duplicates(spark):
    texts = odd_texts()
    prints = brute_prints(texts)
    root = brute_roots(prints, 4)
    smallest = [min(known(i) for (i, _), r in zip(texts, root) if r == own) for own in root]
    expected = [(i, p - (p >> 63 << 64), None if s == LAST else s) for (i, _), p, s in zip(texts, prints, smallest)]
    rows = simhash.near_duplicates(documents(spark)).select("doc_id", "print", "component_id").collect()
    assert in_order(map(tuple, rows)) == in_order(expected)
    kept = simhash.keep_first(documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == len(set(root))


def test_unlike_documents_stay_whatever_their_ids(spark):
    rng = random.Random(12)
    unlike = [sentence(rng, 60) for _ in range(6)]
    texts = [*((None, t) for t in unlike[:4]), (None, unlike[0]), (7, unlike[4]), (7, unlike[5]), (8, unlike[5])]
    assert len(set(brute_roots(brute_prints(texts), 4))) == len(unlike)
    kept = [(r.doc_id, r.text) for r in simhash.keep_first(documents(spark, texts)).collect()]
    assert in_order(kept) == in_order([*((None, t) for t in unlike[:4]), (7, unlike[4]), (7, unlike[5])])


def test_links_in_crowded_cells(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(0, 2**62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (150, 2))}
    prints = sorted(near | {int(x) for x in rng.integers(0, 2**62, 50)})
    expected = brute_roots(prints, 4)
    for block, bands in ((2000, None), (20, None), (20, 7), (2000, 8)):
        monkeypatch.setattr(simhash, "BLOCK", block)
        table = spark.createDataFrame([(p,) for p in prints], "print long")
        found = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table, 4, bands)).collect()}
        roots = [found.get(p, p) for p in prints]
        assert len(set(zip(roots, expected))) == len(set(roots)) == len(set(expected))


def test_more_fingerprints_take_more_bands():
    assert [simhash.fitting_bands(n, 4) for n in (0, 10**6, 10**7, 10**8)] == [6, 6, 7, 8]


def test_embedding_distance_is_a_lower_bound():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(0, 2**63, 1000).astype(np.uint64) for _ in range(2))
    bits = lambda x: (x[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int).reshape(-1, 32, 2).sum(axis=2)
    distance = simhash.manhattan(simhash.popcounts(a), simhash.popcounts(b))
    assert (distance == np.abs(bits(a) - bits(b)).sum(axis=1)).all() and (distance <= np.bitwise_count(a ^ b)).all()


def test_components_of_a_long_chain(spark):
    edges = [(k * 7 % 101, (k + 1) * 7 % 101) for k in range(60)] + [(200, 201), (5, 5)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [2, 61]


def test_empty_tables(spark):
    none = documents(spark, [])
    assert substring_dedup.remove_repeated_strings(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.keep_first(none).count() == 0
