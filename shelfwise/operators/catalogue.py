"""Catalogue, genre and reader analytics over current shelf states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.vectors import utc_month
from shelfwise.operators.quality import normalise_spaces


def _star(col="rating"):
    return F.col(col).between(1, 5)


def genre_membership(genre_lists: DataFrame, books: DataFrame) -> DataFrame:
    """Clean (book_id, genre) pairs with the number of distinct sources listing them."""
    known = books.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    pairs = (genre_lists
             .select(F.lower(F.regexp_replace("genre", r"^\s+|\s+$", "")).alias("genre"), "source",
                     F.explode("book_ids").alias("book_id"))
             .where(F.col("genre").isNotNull() & F.col("book_id").isNotNull()))
    return (pairs.join(known, "book_id", "left_semi")
            .groupBy("book_id", "genre").agg(F.count_distinct("source").alias("n_sources")))


def edition_groups(books: DataFrame) -> DataFrame:
    """Editions per work with a case- and spacing-insensitive title."""
    norm = F.lower(normalise_spaces(F.col("title")))
    return (books.select("work_id", "book_id", norm.alias("norm_title"))
            .groupBy("work_id").agg(
                F.count(F.lit(1)).alias("n_editions"),
                F.sort_array(F.collect_list("book_id")).alias("book_ids"),
                F.min("norm_title").alias("norm_title"),
                F.count_distinct("norm_title").alias("n_titles")))


def book_popularity(state: DataFrame, books: DataFrame) -> DataFrame:
    """Per catalogue book: shelving pairs, finished, rated (1-5 stars), mean stars, reviewed."""
    stats = state.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_shelved"),
        F.count(F.when(F.col("is_read") == 1, 1)).alias("n_read"),
        F.count(F.when(_star(), 1)).alias("n_rated"),
        F.avg(F.when(_star(), F.col("rating"))).alias("mean_rating"),
        F.count(F.when(F.col("is_reviewed") == 1, 1)).alias("n_reviewed"))
    return books.select("book_id", "title").join(stats, "book_id", "left").select(
        "book_id", "title",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_shelved", "n_read", "n_rated")],
        "mean_rating",
        F.coalesce(F.col("n_reviewed"), F.lit(0)).cast("long").alias("n_reviewed"))


def genre_top_books(engaged: DataFrame, membership: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` books per genre by distinct engaged readers.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    genre with a huge list ships at most k rows per map task.
    """
    readers = engaged.groupBy("book_id").agg(F.count_distinct("user_id").alias("n_readers"))
    ranked = membership.select("book_id", "genre").join(readers, "book_id")
    w = Window.partitionBy("genre").orderBy(F.col("n_readers").desc(), F.col("book_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int"), "book_id", "n_readers"))


def reader_genre_mix(engaged: DataFrame, membership: DataFrame) -> DataFrame:
    """Share of each reader's engaged books in each genre."""
    books_per_reader = engaged.groupBy("user_id").agg(F.count_distinct("book_id").alias("_total"))
    per_genre = (engaged.select("user_id", "book_id").distinct()
                 .join(membership.select("book_id", "genre"), "book_id")
                 .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_books")))
    return per_genre.join(books_per_reader, "user_id").select(
        "user_id", "genre", "n_books", (F.col("n_books") / F.col("_total")).alias("share"))


def reader_rating_stats(state: DataFrame) -> DataFrame:
    """Per reader over 1-5 star current states: count, mean, sample std, fives."""
    return (state.where(_star()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.count(F.when(F.col("rating") == 5, 1)).alias("n_five")))


def monthly_chain_funnel(state: DataFrame) -> DataFrame:
    """Per UTC month of updated_at: shelved >= read >= rated >= reviewed, and readers."""
    read = F.col("is_read") == 1
    rated = read & _star()
    reviewed = rated & (F.col("is_reviewed") == 1)
    return (state.withColumn("month", utc_month("updated_at")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_shelved"),
        F.count(F.when(read, 1)).alias("n_read"),
        F.count(F.when(rated, 1)).alias("n_rated"),
        F.count(F.when(reviewed, 1)).alias("n_reviewed"),
        F.count_distinct("user_id").alias("n_readers")))


def book_reader_counts_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct readers per book with a HyperLogLog++ sketch per book.

    One shuffle of fixed-size sketches instead of a (book, reader) distinct; rsd 0.01
    keeps the per-book error far inside 5%.
    """
    return (events.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
            .groupBy("book_id").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("readers_est")))


def book_rating_median(engaged: DataFrame) -> DataFrame:
    """Median star rating per book from a five-bucket histogram.

    Star ratings take five values, so a per-book histogram is a fixed-size summary that
    aggregates map-side like a sketch and yields the lower median exactly.
    """
    stars = engaged.where(_star())
    counts = stars.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        *[F.count(F.when(F.col("rating") == r, 1)).alias(f"_c{r}") for r in range(1, 6)])
    half = F.ceil(F.col("n_ratings") / 2)
    cum = F.lit(0)
    median = None
    for r in range(1, 6):
        cum = cum + F.col(f"_c{r}")
        median = (F.when(cum >= half, F.lit(r)) if median is None else median.when(cum >= half, F.lit(r)))
    return counts.select("book_id", "n_ratings", median.cast("int").alias("median_est"))
