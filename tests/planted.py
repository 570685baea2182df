"""Planted-taste fixture: readers 0-399, books 0-199, taste when user % 4 == book % 4.

Pairs are observed with a keyed probability (0.6 for a match, ``off_taste`` otherwise); ratings
are 4 for a match and 1 otherwise, plus (book // 4) % 2. Rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.hashing import keyed_uniform


def planted_events(spark, off_taste=0.1):
    t = dt.datetime(2016, 1, 1)
    pairs = (spark.range(400).select(F.col("id").alias("user_id"),
                                     F.explode(F.sequence(F.lit(0), F.lit(199))).alias("book_id"))
             .withColumn("book_id", F.col("book_id").cast("long")))
    match = (F.col("user_id") % 4) == (F.col("book_id") % 4)
    key = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("book_id").cast("string"))
    observed = keyed_uniform(1, "obs", key) < F.when(match, F.lit(0.6)).otherwise(F.lit(off_taste))
    rating = F.when(match, F.lit(4)).otherwise(F.lit(1)) + (F.floor(F.col("book_id") / 4) % 2)
    return pairs.where(observed).select(
        "user_id", "book_id", F.lit(1).alias("is_read"), rating.cast("int").alias("rating"),
        F.lit(1).alias("is_reviewed"), F.lit(t).cast("timestamp").alias("updated_at"),
        F.lit(t).cast("timestamp").alias("ingested_at"))
