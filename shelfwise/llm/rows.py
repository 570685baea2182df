"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def keyed(docs: DataFrame, name: str, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` behind a column ``name`` with a number that tells rows apart.

    It is made of the file and the row's place in it, so that every scan gives the same
    numbers, however Spark cuts the files. ``docs`` must be read from stored files.
    """
    file = F.xxhash64(F.col("_metadata.file_path"))
    path = F.col("_metadata.file_path")
    found = docs.select(file.alias("file"), path.alias("path")).groupBy("file").agg((F.min("path") != F.max("path")).alias("clash")).collect()
    if any(r.clash for r in found):
        raise ValueError("two files share a checksum of their names; rename one of them")
    # Two numbers for each file, so this is small next to the files themselves.
    files = docs.sparkSession.createDataFrame([(f, i) for i, f in enumerate(sorted(r.file for r in found))], "__file long, __number long")
    rows = docs.select(file.alias("__file"), F.col("_metadata.row_index").alias("__at"), *columns)
    number = F.shiftleft("__number", 40) + F.col("__at")
    return rows.join(F.broadcast(files), "__file").select(number.alias(name), *[F.col(f"`{c}`") for c in rows.columns[2:]])


def numbered(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` under a number ``row``. Document ids may be null or repeated, so joins go by this number."""
    return keyed(docs, "row", *columns)


def restrict(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose number is in column ``row`` of ``rows`` (``left_anti``: is not), as they are."""
    return keyed(docs, "__row", "*").join(rows.select(F.col("row").alias("__row")), "__row", how).drop("__row")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id's text, modulo ``divisor``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor
