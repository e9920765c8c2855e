"""Quality rules, personal data, archives and vector search against brute force or held-out examples."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from tessera.llm import personal_data, quality, vector_search, web_archive
from tessera.session import scratch_path
from tests.llm.rows import documents, odd_texts

in_order = lambda rows: sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def test_quality_measures(spark):
    expected = []
    for i, t in odd_texts() + [(60, "a b " * 5 + "# $ x\n\n x\nq\nq")]:
        words = re.findall("[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if often[w] > 1:
                covered.update(range(k, k + 8))
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        expected.append((i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(covered), failed))
    rows = quality.judge(documents(spark, odd_texts() + [(60, "a b " * 5 + "# $ x\n\n x\nq\nq")]), ["doc_id"])
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert in_order(tuple(r[n] for n in names) for r in rows.collect()) == in_order(expected)
    kept = quality.keep_good(documents(spark))
    assert kept.columns == documents(spark).columns and kept.count() == sum(not e[-1] for e in expected[:-1])


def test_weak_signs_count_on_bad_hosts_only(spark):
    rng = random.Random(4)
    good = lambda: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(40))
    rows = [(k, good() if k % 2 else "bad", "spam") for k in range(200)] + [(1000 + k, good(), "fine") for k in range(200)]
    rows += [(500, good() + " $$$$$$$$", "spam"), (1500, good() + " $$$$$$$$", "fine"), (501, "x", "small")] + [(600 + k, "bad", "spam") for k in range(50)]
    verdicts = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert not verdicts[500].kept and verdicts[1500].kept
    assert verdicts[1].kept, "a clean document stays, whatever its host"
    assert verdicts[501].host_rate < 1, "one document does not decide about a host"


def test_strong_signs_count_on_ordinary_hosts(spark, sf01):
    read = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet")
    verdicts = quality.judge(read("documents"), ["doc_id"]).where("NOT base_failed").join(read("labels"), "doc_id")
    kept = {good: [r.kept for r in verdicts.collect() if r.quality == good] for good in (0, 1)}
    assert len(kept[0]) >= 10 and sum(kept[0]) < 0.2 * len(kept[0]), "documents labelled bad go"
    assert len(kept[1]) >= 100 and sum(kept[1]) > 0.99 * len(kept[1]), "clean documents stay"


def test_empty_documents(spark):
    none = documents(spark, [])
    assert quality.judge(none, ["doc_id"]).count() == quality.keep_good(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}
            if fits[kind]:
                out.append((kind, *m.span()))
    return out


def test_base_patterns_equal_a_plain_search():
    # made-up addresses and numbers
    rng = random.Random(8)
    texts = ["a@b@c.d a@b.c@d.e x@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "+1 +12 345 678 9 10 +1 (839) 555-1724", "4111-1111 1111 1111 4111111111111111", "@", "",
             "0" * 4000 + ".1.2.3 " + "0" * 4000 + "256.1.2.3"]
    texts += ["".join(rng.choice("0123456789.+-@ a(") for _ in range(200)) for _ in range(200)]
    for text in texts:
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_random_field_on_held_out_examples():
    rng, weights = random.Random(99), personal_data.trained_field()
    lines = [personal_data.example(rng) for _ in range(300)]
    found = personal_data.added_spans([text for text, _ in lines], weights)
    right = sum(len(set(a) & set(b)) for (_, a), b in zip(lines, found))
    assert right / sum(len(a) for _, a in lines) > 0.97 and right / sum(map(len, found)) > 0.97


def test_long_runs_of_numbers_take_little_memory(monkeypatch):
    # made-up numbers and contact data
    rng, weights = random.Random(5), personal_data.trained_field()
    numbers = " ".join(str(rng.randint(0, 99999)) for _ in range(20_000))
    tracemalloc.start()
    personal_data.added_spans([numbers], weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1000 * 20_000, f"{peak / 20_000:.0f} bytes a word"
    mixed = [" ".join(re.findall(r"\S*[0-9@]\S*", " ".join(personal_data.example(rng)[0] for _ in range(60)))), numbers[:500], "", "1"]
    whole = personal_data.added_spans(mixed, weights)
    monkeypatch.setattr(personal_data, "BLOCK", 7)
    assert personal_data.added_spans(mixed, weights) == whole and len(whole[0]) > 20


def test_personal_data_is_masked(spark):
    # made-up contact data
    text = 'write to ann.lee@mail.example.com or +1 (839) 555-1724, token = "e7fbfec6a80404dc513b99d3fdbf2a6e53400638" room 12'
    found = personal_data.find_personal_data(documents(spark, [(1, text), (2, None), (None, "plain words")]))
    rows = {r.row.doc_id: r for r in found.collect()}
    assert [s.kind for s in rows[1].base] == ["email", "phone"] and [s.kind for s in rows[1].spans] == ["email", "phone", "secret"]
    masked = {r.row.doc_id: r.text for r in personal_data.mask_personal_data(found).collect()}
    assert masked == {1: 'write to [email] or [phone], token = "[secret]" room 12', 2: "", None: "plain words"}


def test_very_long_numbers_and_odd_column_names(spark):
    # made-up numbers
    table = spark.createDataFrame([("0" * 5000 + ".1.2.3", 1, 2)], "text string, `my col` int, `a-b` int")
    row = personal_data.mask_personal_data(personal_data.find_personal_data(table)).first()
    assert row.text == "[ip]" and row.row.asDict() == {"my col": 1, "a-b": 2}


def test_archive_round_trip(spark):
    pages = [(1, "http://a.example/x?y=1", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://[bad", None), (4, "line\nbreak", ""), (5, "u", "é\r\n\r\n" * 3000), (None, "v", "<p>one</p>"), (6, "w", "two"), (6, "w", "two")]
    path = scratch_path(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS sha1"), path)
    rows = web_archive.captures(web_archive.read_records(spark, path)).collect()
    digest = lambda t: "sha1:" + base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    newest = {}
    for i, _, html in pages:
        newest[html or ""] = max(i or -1, newest.get(html or "", -1))
    expected = []
    for i, _, html in pages:
        own = newest[html or ""] == (i or -1)
        expected.append((str(i or ""), str(len((html or "").encode())), digest(html), "response" if own else "revisit", "" if own else str(newest[html or ""])))
    got = [(r.metadata["page-id"], r.metadata["payload-length"], r.response.payload_digest, r.response.kind, r.metadata["refers-to-page"]) for r in rows]
    assert sorted(got) == sorted(expected) and all(r.request is not None for r in rows)
    body = next(bytes(r.response.block) for r in rows if r.metadata["page-id"] == "5")
    assert body.endswith(("\r\n\r\n" + pages[4][2]).encode())


def test_captures_of_incomplete_archives(spark):
    # made-up records: a request that no capture names, a capture without one, and a record of another kind
    rows = [("r1", "response", None, "u", "d", b"page"), ("m1", "metadata", "r1", "u", None, b"a: 1\r\nb: 2\r\n"), ("q9", "request", "r9", "u", None, b"GET"),
            ("i", "warcinfo", None, None, None, b"software"), ("r2", "revisit", "r1", None, "d", b""), ("q2", "request", "r2", None, None, b"GET")]
    table = spark.createDataFrame(rows, "record_id string, kind string, concurrent_to string, uri string, payload_digest string, block binary")
    found = {r.capture: r for r in web_archive.captures(table).collect()}
    assert set(found) == {"r1", "r2"}
    assert found["r1"].response.asDict() == {"kind": "response", "uri": "u", "payload_digest": "d", "block": b"page"} and found["r1"].request is None
    assert found["r1"].metadata["a"] == "1" and found["r1"].metadata["b"] == "2"
    assert found["r2"].request.block == b"GET" and found["r2"].metadata is None and found["r2"].response.uri is None
    assert web_archive.captures(table.limit(0)).count() == 0


def test_one_longer_vector_does_not_remove_the_others(spark):
    # the vector with extra components is malformed on purpose
    vectors = [(k, [float(k), 1.0]) for k in range(5)] + [(9, [1.0] * 3)]
    found = vector_search.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "vec_id = 0", k=10).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3, 4]


def test_vector_search(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = [(k, [float(x) for x in rng.normal(size=8) * rng.uniform(0.1, 2)]) for k in range(300)]
    vectors += [(300 + k, vectors[7][1]) for k in range(150)] + [(500, None), (510, [1.0, None] * 4), (520, [float("nan")] * 8), (530, [1.0]), (None, [1.0] * 8), (540, [0.0] * 8)]
    known = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors if i is not None and v and len(v) == 8 and None not in v and np.isfinite(v).all()}
    ids, table = np.array(sorted(known)), spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    exact = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors if i in known}
    expected = []
    for q in ids[ids % 10 == 0]:
        scores = np.array([exact[i] @ exact[q] for i in ids])
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:10]
        expected += [(int(q), n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)]
    for block in (4096, 7):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
        monkeypatch.setattr(vector_search, "SAMPLE", 40)
        assert sorted(map(tuple, vector_search.top_k(table, "vec_id % 10 = 0").collect())) == expected
    assert vector_search.top_k(table.where("vec_id < 0"), "vec_id % 10 = 0").count() == 0
    assert vector_search.top_k(table.where("vec_id < 4"), "vec_id = 0").count() == 3
