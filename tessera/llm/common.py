"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.session import scratch_path
from tessera.sources.tables import table_path

#: Stands for a null document id in comparisons: such documents come after all others.
LAST_ID = 2**63 - 1


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and read it back.

    Later steps then start from files that all executors see, so nothing is
    computed twice and a lost executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` (null: ``LAST_ID``) and whole ``text`` (null: empty), whatever else the input holds."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def shown_id(column: str = "doc_id") -> Column:
    """The id as the input had it: ``LAST_ID`` is null again."""
    return F.nullif(F.col(column), F.lit(LAST_ID)).alias(column)


def write_binary(files: DataFrame, path: str) -> None:
    """Write each ``value`` (binary) of ``files`` as a file of its own below the new folder ``path``.

    Spark's text writer does this on any file system that it knows; it ends
    each file with one zero byte.
    """
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of the files that ``write_binary`` made; none if it had no rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("path", "content")


def as_rows(documents: DataFrame, *hashed: str) -> DataFrame:
    """Documents as ``row`` (a struct of all columns), ``doc_id`` (null: ``LAST_ID``) and ``row_hash``.

    The struct keeps the input's own columns apart from those that an operator
    adds.  ``row_hash`` covers the ``hashed`` columns, so with the id it tells
    rows apart that differ in them.
    """
    return documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.xxhash64(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in hashed]).alias("row_hash"))


def with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with their first ``columns`` from ``row`` (without text) and ``text``; ``n_chars`` follows the text."""
    own = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def row_schema(rows: DataFrame, rest: str) -> StructType:
    """The struct column ``row`` as ``rows`` has it, whatever its fields are called, followed by the columns of ``rest``."""
    return StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(rest)])
