"""Dense id and rating encodings fitted on the training split.

An index is the value's position among the sorted distinct training values. Dense
positions come from ``rank_within`` (range partitions plus their offsets), not from
a global ``row_number`` over one partition, and the dictionaries stay DataFrames that
are joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ranking import RANK, rank_within


def fit_index(values: DataFrame, col: str, idx_col: str) -> DataFrame:
    """Dictionary (value, idx) over the distinct non-null values, ascending numeric order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return rank_within(distinct, [], [col]).select(col, F.col(RANK).cast("int").alias(idx_col))


def _apply(rows: DataFrame, dictionary: DataFrame, col: str, idx_col: str, unseen: str, what: str) -> DataFrame:
    joined = rows.join(dictionary, col, "left")
    if unseen == "drop":
        return joined.where(F.col(idx_col).isNotNull())
    if unseen != "raise":
        raise ValueError("unseen must be 'raise' or 'drop'")
    # Fails the job inside the plan (no extra pass) when a value has no index.
    message = f"{what} value absent from training; use unseen='drop' to leave such rows out"
    return joined.withColumn(idx_col, F.when(F.col(idx_col).isNull(), F.raise_error(F.lit(message)))
                             .otherwise(F.col(idx_col)).cast("int"))


def encode_ids(warm_rows: DataFrame, unseen: str = "raise") -> DataFrame:
    """Add user_idx and book_idx to every row of train and of the warm val / test rows.

    Books of ``warm_rows`` are all in training (cold rows were dropped), so only an
    unseen reader can fail; with ``unseen='drop'`` such rows are left out.
    """
    train = warm_rows.where(F.col("split") == "train")
    users = fit_index(train, "user_id", "user_idx")
    books = fit_index(train, "book_id", "book_idx")
    coded = _apply(warm_rows, users, "user_id", "user_idx", unseen, "reader")
    return _apply(coded, books, "book_id", "book_idx", unseen, "book")


def encode_ratings(warm_rows: DataFrame, unseen: str = "raise") -> DataFrame:
    """Add rating_idx: the rating's position among distinct training ratings."""
    ratings = fit_index(warm_rows.where(F.col("split") == "train"), "rating", "rating_idx")
    return _apply(warm_rows, ratings, "rating", "rating_idx", unseen, "rating")


def interaction_matrices(warm_rows: DataFrame, unseen: str = "raise") -> DataFrame:
    """Coordinate rows (split, user_idx, book_idx, rating_idx, n_users, n_books).

    All three splits share the training shape; repeated coordinates stay separate rows.
    """
    coded = encode_ratings(encode_ids(warm_rows, unseen), unseen)
    train = warm_rows.where(F.col("split") == "train")
    shape = train.agg(F.count_distinct("user_id").alias("n_users"), F.count_distinct("book_id").alias("n_books"))
    # ``shape`` is a one-row aggregate, so broadcasting it is bounded.
    return coded.join(F.broadcast(shape)).select(
        "split", "user_idx", "book_idx", "rating_idx",
        F.col("n_users").cast("long").alias("n_users"), F.col("n_books").cast("long").alias("n_books"))
