"""Readers' factors from books' factors alone: one least-squares problem for each reader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.scoring import BOOK_ROWS, READER_ROWS, ReaderBooks, dealt
from shelfwise.sources.factor_file import write_factor_file

PAIR_ROWS = 4096


def fold_in(ratings: DataFrame, books: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """(user_id, features) for every reader of ``ratings`` (user_id, book_id, rating) with a rated book in ``books``.

    A reader with n such books gets the x that solves (Y'Y + reg_param n I) x = Y'r, where Y
    holds the books' factors and r the ratings: the step of the rating model for readers,
    so it also serves readers whom the model never saw. Tasks solve blocks of readers at once.
    """
    factors = write_factor_file(books)
    pair = F.struct(F.col("book_id").cast("long").alias("book"), F.col("rating").cast("double").alias("rating"))
    readers = dealt(ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(pair)).alias("pairs"))
                    .select("user_id", F.col("pairs.book").alias("books"), F.col("pairs.rating").alias("ratings")))

    def solved(lists: ReaderBooks, ratings: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        left = right = None
        count = np.zeros(n)
        for ids, vectors, _ in factors.chunks(BOOK_ROWS):
            if left is None:
                left, right = np.zeros((n, vectors.shape[1], vectors.shape[1])), np.zeros((n, vectors.shape[1]))
            pairs, rows, at = lists.within(ids)
            for k in range(0, len(pairs), PAIR_ROWS):
                row, y = rows[k:k + PAIR_ROWS], vectors[at[k:k + PAIR_ROWS]]
                np.add.at(left, row, y[:, :, None] * y[:, None, :])
                np.add.at(right, row, y * ratings[pairs[k:k + PAIR_ROWS], None])
                np.add.at(count, row, 1)
        known = np.flatnonzero(count)
        if not len(known):
            return known, np.zeros((0, 1))
        ridge = reg_param * count[known, None, None] * np.eye(left.shape[1])
        return known, np.linalg.solve(left[known] + ridge, right[known, :, None])[..., 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), READER_ROWS):
                block = batch.slice(at, READER_ROWS)
                lists = ReaderBooks(block.column("books"))
                ratings = block.column("ratings").flatten().to_numpy(zero_copy_only=False)[lists.order]
                known, vectors = solved(lists, ratings, len(block))
                ends = pa.array(np.arange(len(known) + 1) * vectors.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [block.column("user_id").take(pa.array(known)), pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()))],
                    names=["user_id", "features"])

    return readers.mapInArrow(run, "user_id long, features array<double>")
