"""Benchmark passages in documents, found by winnowing.

A text's fingerprints are the smallest hashes of six words in a row within
each window of five such hashes.  Two texts that share ten words in a row
share a whole window and thus its smallest hash, so no shared passage of that
length is missed, while two thirds of all hashes need no comparison.
Documents and benchmark items meet on equal fingerprints, which carry the few
words around them; from there a hit is extended word by word in both
directions, and only runs of ten equal words count.

All steps are built-in functions.  Documents are not shuffled, only hits are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import shown_id, stored, texts
from tessera.llm.quality import bind

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a row that count as a shared passage, and words in a hash.
PASSAGE, GRAM = 10, 6


def words_of(text: Column) -> Column:
    """Words of a text: letters, digits and all non-ASCII characters, with A-Z in lower case."""
    # plain ASCII text has nothing else that ``lower`` could change
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def fingerprints(words: Column, passage: int, gram: int) -> Column:
    """``hash``, place ``at`` (from 1) and the words around each fingerprint: ``before`` (nearest first) and ``after`` (from ``at``)."""
    window = passage - gram + 1
    starts = F.sequence(F.lit(1), F.size(words) - (gram - 1))
    # of equal hashes the last one is taken, in every text alike
    grams = F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice(words, i, gram)).alias("hash"), (-i).alias("at")))

    def smallest(all_grams: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(all_grams) - (window - 1)), lambda i: F.array_min(F.slice(all_grams, i, window)))

    def without_repeats(chosen: Column) -> Column:
        return F.filter(chosen, lambda g, k: (k == 0) | (g["at"] != F.get(chosen, F.greatest(k - 1, F.lit(0)))["at"]))

    def surrounded(g: Column) -> Column:
        first = F.greatest(-g["at"] - (passage - gram), F.lit(1))
        return F.struct(F.lit(passage).alias("passage"), g["hash"].alias("hash"), (-g["at"]).alias("at"),
                        F.reverse(F.slice(words, first, -g["at"] - first)).alias("before"), F.slice(words, -g["at"], passage).alias("after"))

    chosen = bind(bind(grams, smallest), without_repeats) if window > 1 else grams
    return F.when(F.size(words) >= passage, F.transform(chosen, surrounded))


def equal_words(a: Column, b: Column) -> Column:
    """How many words two lists share from their start."""
    first_other = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(a)).cast("int")


def runs(places: Column) -> Column:
    """Ascending places as spans of neighbours: ``first`` and ``end`` (exclusive)."""
    edge = lambda step: F.filter(places, lambda x, k: F.coalesce(F.try_element_at(places, k + 1 + step) != x + step, F.lit(True)) if step > 0
                                 else (k == 0) | (F.get(places, F.greatest(k - 1, F.lit(0))) != x - 1))
    return F.zip_with(edge(-1), edge(1), lambda a, b: F.struct(a.alias("first"), (b + 1).alias("end")))


def benchmark_prints(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """Fingerprints of all items with the items that share them, and the lengths of items shorter than a passage."""
    known = stored(items.select(F.col("item_id").cast("string").alias("item"), words_of(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("words")), "items")
    size = F.size("words")
    short = sorted(r[0] for r in known.where(size.between(1, PASSAGE - 1)).select(size).distinct().collect())  # PASSAGE - 1 numbers at most
    prints = known.where(size >= PASSAGE).select("item", F.explode(fingerprints(F.col("words"), PASSAGE, GRAM)).alias("p"))
    for n in short:
        prints = prints.union(known.where(size == n).select("item", F.explode(fingerprints(F.col("words"), n, n)).alias("p")))
    same = ["passage", "hash", "before", "after"]
    return stored(prints.select("item", "p.*").groupBy(*same).agg(F.collect_set("item").alias("items")), "benchmark-prints"), short


def shared_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items: ten words in a row, or the whole of a shorter item.

    documents: ``doc_id``, ``text``; benchmark: ``item_id``, ``text``; other
    columns are ignored.  Null text has no words.  Returns for each row of
    ``documents`` its ``doc_id``, ``n_words``, ``spans`` (``first`` and ``end``
    of each run of shared words, counted from 1, end exclusive) and ``items``
    (distinct ids as text, sorted).  Both lists are empty for a clean document.
    Items without an id are searched for but not listed.
    """
    prints, short = benchmark_prints(benchmark)
    rows = texts(documents).withColumn("text_hash", F.xxhash64("text"))
    own = rows.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
    taken = F.concat(*[F.coalesce(fingerprints(F.col("words"), n, k), F.array()) for n, k in [(PASSAGE, GRAM), *((n, n) for n in short)]])
    found = own.select("doc_id", "text_hash", F.explode(taken).alias("p")).select("doc_id", "text_hash", "p.*")
    other = prints.select("passage", "hash", F.col("before").alias("item_before"), F.col("after").alias("item_after"), "items")
    hits = found.join(other, ["passage", "hash"]).select(
        "doc_id", "text_hash", "passage", "items", (F.col("at") - equal_words(F.col("before"), F.col("item_before"))).alias("first"),
        (F.col("at") + equal_words(F.col("after"), F.col("item_after"))).alias("end")).where("end - first >= passage")
    places = F.array_sort(F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("first", "end")), lambda s: F.sequence(s["first"], s["end"] - 1)))))
    by_document = hits.groupBy("doc_id", "text_hash").agg(
        places.alias("places"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    counted = rows.select("doc_id", "text_hash", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(by_document, ["doc_id", "text_hash"], "left").select(
        shown_id(), "n_words", F.coalesce(runs(F.col("places")), F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))
