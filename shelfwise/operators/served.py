"""Offline evaluation of logged recommendation lists against later shelving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST = ["run_id", "user_id"]


def list_books(served: DataFrame) -> DataFrame:
    """Distinct books of each list, ordered by their lowest position (then book id).

    Output: run_id, user_id, book_id, rank (1-based), served_at (the list's earliest).
    Lists are short (tens of rows), so the per-list window is bounded.
    """
    per_book = served.groupBy(*LIST, "book_id").agg(F.min("pos").alias("_pos"))
    served_at = served.groupBy(*LIST).agg(F.min("served_at").alias("served_at"))
    w = Window.partitionBy(*LIST).orderBy("_pos", "book_id")
    return (per_book.withColumn("rank", F.row_number().over(w))
            .join(served_at, LIST).select(*LIST, "book_id", "rank", "served_at"))


def _hits_and_relevance(served: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hits per list and rank, relevant-set size per list).

    Events reduce to the last update per (reader, book) with a partially aggregated
    group-by; a book is relevant to a list when that update is after the list was served.
    """
    books = list_books(served)
    last = (events.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
            .groupBy("user_id", "book_id").agg(F.max("updated_at").alias("_last")))
    lists = books.select(*LIST, "served_at").distinct()
    relevant = (last.join(lists, "user_id").where(F.col("_last") > F.col("served_at"))
                .groupBy(*LIST).agg(F.count(F.lit(1)).alias("n_relevant")))
    hits = (books.join(last, ["user_id", "book_id"], "left")
            .withColumn("hit", F.coalesce(F.col("_last") > F.col("served_at"), F.lit(False)))
            .select(*LIST, "book_id", "rank", "hit"))
    return hits, lists.join(relevant, LIST, "left").select(
        *LIST, F.coalesce(F.col("n_relevant"), F.lit(0)).alias("n_relevant"))


def served_precision(served: DataFrame, events: DataFrame, ks=(10, 20)) -> DataFrame:
    """Mean precision@k of the lists of each run, for each k."""
    hits, relevant = _hits_and_relevance(served, events)
    per_list = hits.groupBy(*LIST).agg(
        *[F.count(F.when(F.col("hit") & (F.col("rank") <= k), 1)).alias(f"_h{k}") for k in ks])
    rows = relevant.join(per_list, LIST, "left")
    stacked = None
    for k in ks:
        part = rows.select("run_id", F.lit(k).alias("k"),
                           (F.coalesce(F.col(f"_h{k}"), F.lit(0)) / F.lit(float(k))).alias("p"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("run_id", "k").agg(F.avg("p").alias("precision"), F.count(F.lit(1)).alias("n_lists"))


def served_map(served: DataFrame, events: DataFrame) -> DataFrame:
    """Mean average precision of the lists of each run; AP is 0 when nothing is relevant."""
    hits, relevant = _hits_and_relevance(served, events)
    w = Window.partitionBy(*LIST).orderBy("rank")
    ap_terms = (hits.where(F.col("hit"))
                .withColumn("_nth", F.row_number().over(w))
                .groupBy(*LIST).agg(F.sum(F.col("_nth") / F.col("rank")).alias("_sum")))
    per_list = relevant.join(ap_terms, LIST, "left").select(
        "run_id",
        F.when(F.col("n_relevant") > 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("n_relevant"))
        .otherwise(F.lit(0.0)).alias("ap"))
    return per_list.groupBy("run_id").agg(F.avg("ap").alias("map"), F.count(F.lit(1)).alias("n_lists"))


def recommendation_coverage(served: DataFrame, books: DataFrame) -> DataFrame:
    """Coverage, top-book share and Gini concentration of each run's recommendations.

    Gini over all catalogue books uses sum_i (2i - n - 1) x_i / (n sum x) with x ascending.
    Books sharing a count v occupy a contiguous rank range, so the sum is taken over the
    histogram of counts (one row per distinct count) instead of sorting the catalogue.
    """
    rows = served.dropDuplicates()
    known = books.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    n_catalogue = known.agg(F.count(F.lit(1)).alias("n_cat"))

    per_run = rows.groupBy("run_id").agg(
        F.count_distinct("user_id").alias("n_lists"),
        F.count_distinct("book_id").alias("n_books_recommended"),
        F.count(F.lit(1)).alias("_rows"))
    per_book = rows.groupBy("run_id", "book_id").agg(F.count(F.lit(1)).alias("_x"))
    top = per_book.groupBy("run_id").agg(F.max("_x").alias("_top"))

    known_counts = per_book.join(known, "book_id", "left_semi")
    hist = known_counts.groupBy("run_id", "_x").agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy("run_id").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.join(n_catalogue, how="inner")
            .withColumn("_below_known", F.coalesce(F.sum("_m").over(w), F.lit(0))))
    recommended_known = hist.groupBy("run_id").agg(F.sum("_m").alias("_k"))
    terms = (hist.join(recommended_known, "run_id")
             # books never recommended (count 0) take the lowest ranks
             .withColumn("_a", F.col("n_cat") - F.col("_k") + F.col("_below_known"))
             .groupBy("run_id").agg(
                 F.sum(F.col("_x") * F.col("_m") * (2 * F.col("_a") + F.col("_m") - F.col("n_cat"))).alias("_num"),
                 F.sum(F.col("_x") * F.col("_m")).alias("_sum_x")))

    return (per_run.join(top, "run_id").join(terms, "run_id", "left").join(n_catalogue, how="inner")
            .select(
                "run_id", "n_lists", "n_books_recommended",
                (F.col("n_books_recommended") / n_catalogue_col()).alias("coverage"),
                (F.col("_top") / F.col("_rows")).alias("top_share"),
                F.when(F.col("_sum_x") > 0, F.col("_num") / (n_catalogue_col() * F.col("_sum_x")))
                .otherwise(F.lit(0.0)).alias("gini")))


def n_catalogue_col():
    return F.col("n_cat").cast("double")
