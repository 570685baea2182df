"""Item factor sampling, genre tagging and genre geometry in factor space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.hashing import keyed_uniform
from shelfwise.operators.ranking import RANK, rank_within


def sample_item_factors(spark: SparkSession, factors: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` keyed draws with replacement from books ordered by book_id.

    Draw d takes index floor(u(seed, 'draw', d) * m) among the m books. Books get dense
    indexes through the skew-safe ``rank_within``; the draws are generated by Spark and
    joined to the indexed factors on the index, so nothing is collected.
    Output: draw, book_id, features.
    """
    indexed = rank_within(factors.select("book_id", "features"), [], ["book_id"]).select(
        F.col(RANK).alias("idx"), "book_id", "features")
    m = indexed.count()
    if m == 0:
        return indexed.select(F.col("idx").alias("draw"), "book_id", "features").limit(0)
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.floor(keyed_uniform(seed, "draw", F.col("id")) * F.lit(m)).cast("long").alias("idx"))
    return draws.join(indexed, "idx").select("draw", "book_id", "features")


def label_item_genres(points: DataFrame, membership: DataFrame) -> DataFrame:
    """One row per point and genre of its book; a book without genre keeps one null row."""
    return points.select("draw", "book_id").join(membership.select("book_id", "genre"), "book_id", "left").select(
        "draw", "book_id", "genre")


def genre_factor_centroids(factors: DataFrame, membership: DataFrame) -> DataFrame:
    """Per genre: books with factors, element-wise mean vector and mean distance to it.

    The mean is an aggregate over (genre, dimension) cells, so a large genre is summed
    map-side; the per-genre centroid table is tiny (genres x dimensions).
    """
    tagged = factors.select("book_id", "features").join(membership.select("book_id", "genre"), "book_id")
    cells = (tagged.select("genre", F.posexplode("features").alias("dim", "value"))
             .groupBy("genre", "dim").agg(F.avg("value").alias("mean")))
    centroids = (cells.groupBy("genre").agg(F.sort_array(F.collect_list(F.struct("dim", "mean"))).alias("_c"))
                 .select("genre", F.transform("_c", lambda c: c["mean"]).alias("centroid")))
    dist = F.sqrt(F.aggregate(F.zip_with("features", "centroid", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, v: acc + v))
    spread = (tagged.join(centroids, "genre")
              .groupBy("genre").agg(F.count(F.lit(1)).alias("n_books"), F.avg(dist).alias("mean_dist")))
    return spread.join(centroids, "genre").select("genre", "n_books", "centroid", "mean_dist")
