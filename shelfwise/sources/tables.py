"""Declared schemas and readers for the shelving tables.

Every table is read with its declared schema (never inferred), so a drifted file fails
loudly and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHELF_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("is_read", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("is_reviewed", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SHELF_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("work_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("language_code", T.StringType()),
    T.StructField("num_pages", T.IntegerType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("isbn13", T.StringType()),
    T.StructField("description", T.StringType()),
])

GENRE_LISTS = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("book_ids", T.ArrayType(T.LongType())),
])

FACTOR_LINES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

SERVED_RECS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("served_at", T.TimestampType()),
])

# Split outputs: one row per kept (user, book) rating.
SPLIT_ROWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
])

SCHEMAS = {
    "shelf_events": SHELF_EVENTS,
    "shelf_csv_lines": SHELF_CSV_LINES,
    "books": BOOKS,
    "genre_lists": GENRE_LISTS,
    "factor_lines": FACTOR_LINES,
    "served_recs": SERVED_RECS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_shelf_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shelf_events")


def read_books(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "books")
