"""Cleaning, sampling and per-user train / validation / test splitting.

The unit of sampling and of cohort assignment is the reader: a reader keeps all or none
of their rows, and the cohort comes from a keyed hash of the reader id, so neither
depends on partitioning nor on which other readers are present. Because both are
row-level predicates on ``user_id`` they are applied before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import keyed_uniform
from shelfwise.operators.ranking import GROUP_SIZE, RANK, rank_within
from shelfwise.operators.shelf_state import current_shelf_state, is_engaged

SPLITS = ("train", "val", "test")
DEFAULT_WEIGHTS = (0.6, 0.2, 0.2)


def user_activity(engaged: DataFrame, threshold: int = 10) -> DataFrame:
    """Readers with more than ``threshold`` engaged rows: (user_id, n_engaged)."""
    return (engaged.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_engaged"))
            .where(F.col("n_engaged") > threshold))


def active_user_rows(engaged: DataFrame, threshold: int = 10) -> DataFrame:
    """Engaged rows of readers with more than ``threshold`` of them.

    The per-reader count is a partially aggregated group-by joined back on ``user_id``;
    AQE broadcasts the count table when it is measured small and otherwise splits a hot
    reader's partition in the sort-merge join.
    """
    active = user_activity(engaged, threshold).select("user_id")
    return engaged.join(active, "user_id", "left_semi").select("user_id", "book_id", "rating")


def sample_predicate(fraction: float, seed: int = 1):
    """Keyed reader sample; ``None`` when the fraction keeps everyone."""
    if fraction >= 1:
        return None
    return keyed_uniform(seed, "sample", F.col("user_id")) < F.lit(float(fraction))


def sample_users(rows: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """All rows of readers with u(seed, 'sample', user_id) < fraction."""
    predicate = sample_predicate(fraction, seed)
    return rows if predicate is None else rows.where(predicate)


def cohort_expr(seed: int = 1, weights=DEFAULT_WEIGHTS):
    """train / val / test by u(seed, 'split', user_id) against normalised weights."""
    total = float(sum(weights))
    cut_train = weights[0] / total
    cut_val = (weights[0] + weights[1]) / total
    u = keyed_uniform(seed, "split", F.col("user_id"))
    return (F.when(u < cut_train, F.lit("train"))
            .when(u < cut_val, F.lit("val"))
            .otherwise(F.lit("test")))


def user_cohorts(sampled_rows: DataFrame, seed: int = 1, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """One row per sampled reader with its cohort."""
    return sampled_rows.select("user_id").distinct().withColumn("cohort", cohort_expr(seed, weights))


def holdout(rows: DataFrame, order_cols=("book_id",), cut: float = 0.5) -> DataFrame:
    """Label rows train / val / test given a ``cohort`` column.

    For each reader, ``pct`` = (reader rows strictly before this one in ``order_cols``)
    / (n - 1), 0 when n = 1. Validation and test rows with pct < ``cut`` move to train,
    so every evaluated reader also has training rows. Ranks come from the skew-safe
    ``rank_within`` so one very active reader does not land in a single task.
    """
    ranked = rank_within(rows, ["user_id"], list(order_cols))
    pct = F.when(F.col(GROUP_SIZE) <= 1, F.lit(0.0)).otherwise(
        F.col(RANK).cast("double") / (F.col(GROUP_SIZE) - 1).cast("double"))
    return (
        ranked.withColumn("pct", pct)
        .withColumn("split", F.when((F.col("cohort") == "train") | (F.col("pct") < cut), F.lit("train"))
                    .otherwise(F.col("cohort")))
        .drop(RANK, GROUP_SIZE)
    )


def holdout_per_user(sampled_rows: DataFrame, cohorts: DataFrame, cut: float = 0.5) -> DataFrame:
    """(user_id, book_id, rating, pct, split) for sampled rows with their cohorts."""
    labelled = holdout(sampled_rows.join(cohorts, "user_id"), ("book_id",), cut)
    return labelled.select("user_id", "book_id", "rating", "pct", "split")


def labelled_split(events: DataFrame, fraction: float = 0.1, seed: int = 1, threshold: int = 10,
                   weights=DEFAULT_WEIGHTS, order_cols=("book_id",), cut: float = 0.5) -> DataFrame:
    """Raw shelf events to one labelled table (user_id, book_id, rating, split).

    Plan: keyed sample on raw events (a row filter, before any shuffle) -> current state
    (one partially aggregated shuffle) -> engaged filter -> skew-safe per-reader rank,
    whose group sizes also give the activity threshold -> hash cohorts -> holdout labels.
    There are no self-joins on ``user_id``.
    """
    predicate = sample_predicate(fraction, seed)
    raw = events if predicate is None else events.where(predicate)
    state = current_shelf_state(raw)
    extra = [c for c in order_cols if c not in ("user_id", "book_id", "rating")]
    engaged = state.where(is_engaged()).select("user_id", "book_id", "rating", *extra)
    return _labelled(engaged, seed, threshold, weights, order_cols, cut)


def labelled_shelf_rows(rows: DataFrame, fraction: float = 0.1, seed: int = 1, threshold: int = 10,
                        weights=DEFAULT_WEIGHTS, cut: float = 0.5) -> DataFrame:
    """``labelled_split`` of shelf rows without timestamps, such as a cleaned CSV export.

    ``rows`` (user_id, book_id, is_read, rating, is_reviewed) are taken as current states, so
    repeated pairs stay separate rows. Rows without a reader or a book are left out.
    """
    known = sample_users(rows, fraction, seed).where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    engaged = known.where(is_engaged()).select("user_id", "book_id", "rating")
    return _labelled(engaged, seed, threshold, weights, ("book_id",), cut)


def _labelled(engaged: DataFrame, seed: int, threshold: int, weights, order_cols, cut: float) -> DataFrame:
    """Active readers' engaged rows with their split."""
    ranked = rank_within(engaged, ["user_id"], list(order_cols))
    active = ranked.where(F.col(GROUP_SIZE) > threshold).withColumn("cohort", cohort_expr(seed, weights))
    pct = F.when(F.col(GROUP_SIZE) <= 1, F.lit(0.0)).otherwise(
        F.col(RANK).cast("double") / (F.col(GROUP_SIZE) - 1).cast("double"))
    split = F.when((F.col("cohort") == "train") | (pct < cut), F.lit("train")).otherwise(F.col("cohort"))
    return active.select("user_id", "book_id", "rating", split.alias("split"))


def ground_truth(split_rows: DataFrame, split: str = "val") -> DataFrame:
    """Each reader's distinct held-out books of ``split``, ascending."""
    return (split_rows.where(F.col("split") == split)
            .groupBy("user_id").agg(F.sort_array(F.collect_set("book_id")).alias("relevant")))


def training_catalogue(split_rows: DataFrame) -> DataFrame:
    """Distinct books of the training split."""
    return split_rows.where(F.col("split") == "train").select("book_id").distinct()


def drop_cold_items(split_rows: DataFrame) -> DataFrame:
    """Validation and test rows whose book occurs in training."""
    return (split_rows.where(F.col("split") != "train")
            .join(training_catalogue(split_rows), "book_id", "left_semi")
            .select("user_id", "book_id", "rating", "split"))


def warm_split(split_rows: DataFrame) -> DataFrame:
    """Train rows plus the validation and test rows with a known book."""
    train = split_rows.where(F.col("split") == "train").select("user_id", "book_id", "rating", "split")
    return train.unionByName(drop_cold_items(split_rows))


def matrix_shape(split_rows: DataFrame) -> DataFrame:
    """(n_users, n_books): distinct training readers and books."""
    train = split_rows.where(F.col("split") == "train")
    return train.agg(F.count_distinct("user_id").alias("n_users"), F.count_distinct("book_id").alias("n_books"))


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Rows, readers, books and cold-book rows per split; absent splits show zeros."""
    spark = split_rows.sparkSession
    catalogue = training_catalogue(split_rows).withColumn("_warm", F.lit(True))
    flagged = split_rows.join(catalogue, "book_id", "left")
    stats = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("book_id").alias("n_books"),
        F.sum(F.when(F.col("_warm").isNull(), 1).otherwise(0)).cast("long").alias("n_cold_rows"),
    )
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(stats, "split", "left").select(
        "split", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("n_rows", "n_users", "n_books", "n_cold_rows")])


def global_mean_baseline(split_rows: DataFrame, split: str = "val") -> DataFrame:
    """RMSE of predicting the training mean rating for every row of ``split``.

    Both sides are single-row aggregates; the squared error is expanded as
    n*m^2 - 2*m*sum(r) + sum(r^2) so no row-level join is needed.
    """
    train = split_rows.where(F.col("split") == "train").agg(F.avg("rating").alias("mean"))
    target = split_rows.where(F.col("split") == split).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum(F.col("rating").cast("double")).alias("s1"),
        F.sum(F.col("rating").cast("double") ** 2).alias("s2"))
    m, n = F.col("mean"), F.col("n_scored")
    sse = n * m * m - 2 * m * F.col("s1") + F.col("s2")
    rmse = F.when(n > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / n))
    return train.join(target, how="inner").select(
        F.lit(split).alias("split"), "mean", rmse.alias("rmse"), "n_scored")
