"""Shared passages against a search for every window of every item."""

from __future__ import annotations

import random
import re

from tessera.llm import decontamination
from tests.llm.rows import documents, odd_texts, sentence


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain_search(texts, items):
    out = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            passage = words(item)
            n = min(10, len(passage))
            windows = {tuple(passage[k:k + n]) for k in range(len(passage) - n + 1)} if n else set()
            places = [k for k in range(len(own) - n + 1) if tuple(own[k:k + n]) in windows]
            hit.update(p for k in places for p in range(k, k + n))
            found.update([str(item_id)] if places else [])
        out.append((str(doc_id), len(own), sorted(hit), sorted(found)))
    return sorted(out, key=str)


def found(spark, texts, items):
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, passage int")
    rows = decontamination.shared_passages(documents(spark, texts), table).collect()
    assert all(a.end < b.first for r in rows for a, b in zip(r.spans, r.spans[1:]))
    return sorted(((str(r.doc_id), r.n_words, [p - 1 for s in r.spans for p in range(s.first, s.end)], r["items"]) for r in rows), key=str)


def test_equal_to_a_plain_search(spark):
    rng = random.Random(11)
    texts, letters = odd_texts(), lambda n: " ".join(rng.choice("ab") for _ in range(n))
    passage = texts[3][1].split(" ")
    texts += [(200 + k, letters(60)) for k in range(30)] + [(300, "ÀB ñ, x" + " É1 b" * 6), (301, "one two"), (302, "x One, TWO! y one")]
    items = [(1, " ".join(passage[5:30]).upper()), (2, " ".join(passage[:9])), (3, " ".join(passage[20:30])), (4, " ".join(["new", *passage[40:49], "new"])),
             (5, letters(40)), (6, letters(12)), (7, letters(5)), (8, "word " * 30), (9, "ÀB Ñ É1 b É1 b É1 b É1 b É1 b"), (10, "one two"), (11, None), (12, " .,")]
    expected = plain_search(texts, items)
    assert sum(bool(r[2]) for r in expected) > 25
    assert found(spark, texts, items) == expected


def test_no_benchmark_or_no_documents(spark):
    assert found(spark, odd_texts(), []) == plain_search(odd_texts(), [])
    assert found(spark, [], [(1, sentence(random.Random(1), 20))]) == []
