"""Popularity baseline recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ranking import RANK, rank_within


def popularity_top_k(split_rows: DataFrame, k: int = 10, users_from=("val", "test")) -> DataFrame:
    """The ``k`` most popular training books each evaluated reader has not trained on.

    Popularity is distinct training readers per book; ties by lower book id. Books get one
    global position g. A reader whose training books occupy some of the top positions
    needs exactly k + m candidates, m being the number of its training books that sit
    before its k-th unseen position; m comes from each training book's rank among the
    reader's own (g - rank = unseen books ahead of it). So each reader expands to about
    k + m candidate positions, never to its whole history or the whole catalogue.
    Output: user_id, pos, book_id, popularity.
    """
    train = split_rows.where(F.col("split") == "train").select("user_id", "book_id")
    pop = train.groupBy("book_id").agg(F.count_distinct("user_id").alias("popularity"))
    ranked = (rank_within(pop.withColumn("_neg", -F.col("popularity")), [], ["_neg", "book_id"])
              .select("book_id", "popularity", F.col(RANK).alias("g")))
    evaluated = split_rows.where(F.col("split").isin(*users_from)).select("user_id").distinct()
    seen = (train.join(evaluated, "user_id", "left_semi").distinct()
            .join(ranked.select("book_id", "g"), "book_id"))
    seen_ranked = rank_within(seen, ["user_id"], ["g"])
    ahead = (seen_ranked.where(F.col("g") - F.col(RANK) < k)
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("_m")))
    positions = (evaluated.join(ahead, "user_id", "left")
                 .select("user_id", F.explode(F.sequence(F.lit(0), F.lit(k) + F.coalesce(F.col("_m"), F.lit(0)) - 1))
                         .alias("g")))
    candidates = (positions.join(ranked, "g")
                  .join(seen.select("user_id", "book_id"), ["user_id", "book_id"], "left_anti"))
    w = Window.partitionBy("user_id").orderBy("g")
    return (candidates.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
            .select("user_id", F.col("pos").cast("int"), "book_id", "popularity"))
