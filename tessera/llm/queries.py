"""Corpus operators applied to the tables of a data folder, reduced to digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, line_dedup, packing, personal_data, quality, simhash, substring_dedup, token_store, vector_search, web_archive
from tessera.llm.common import read
from tessera.session import scratch_path


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(read(spark, data_dir, "documents"), path, bpe.read_model(), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document and the text that they decode to, as digests."""
    rows = bpe.round_trip(read(spark, data_dir, "documents"), bpe.read_model())
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), bpe.read_model(), end_id=0, capacity=2048)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that an earlier document holds."""
    rows = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"))
    return rows.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of all documents and the verdict on each."""
    return quality.judge(read(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of all documents."""
    rows = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, distance=4)
    bits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.select("doc_id", bits.alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    rows = personal_data.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("row.doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                       listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    return vector_search.top_k(read(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the captures that they hold."""
    path = scratch_path(spark, "archives")
    web_archive.write_archives(read(spark, data_dir, "pages"), path)
    # the payloads are left behind before the metadata, which is used more than once, is parsed
    found = web_archive.captures(web_archive.read_records(spark, path)).select("response.kind", "response.payload_digest", "metadata")
    fact = lambda name: F.nullif(F.element_at("metadata", name), F.lit("")).cast("long")
    return found.select(
        fact("page-id").alias("page_id"), fact("payload-length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), F.col("kind").alias("record_type"),
        fact("refers-to-page").alias("refers_to"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 50-byte strings that an earlier document holds."""
    rows = substring_dedup.remove_repeated_strings(read(spark, data_dir, "documents"), length=50)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    rows = decontamination.shared_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return rows.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
