"""Books that share readers: a recommender that needs no model.

Pairs of books are never rows of a table. Readers' lists of books lie in files that tasks map
into memory; a task takes some books, looks up the lists of their readers, counts the partners
there and keeps the best. What is shuffled grows with the lists, not with their squares.

A reader who owns a large part of the catalogue pairs nearly everything with everything. The
``LARGE`` readers with most books are therefore not looked up. Each is a bit of a book's mask instead, and two
books share as many of them as their masks have bits in common. Among partners that only
these readers link to a book, those with the same number of common bits are ranked by their number of
readers alone, so the first few of each mask stand for all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.encoding import fit_index
from shelfwise.session import new_work_path, shared_dir, ship_package
from shelfwise.sources.factor_file import map_vectors, put_vectors

BLOCK_BOOKS = 256
LARGE = 8
FILE_ROWS = 1 << 22
LOOKED_UP = 1 << 21
BITS = np.array([bin(mask).count("1") for mask in range(1 << LARGE)])
PARTNERS = "book_id long, rank int, other_id long, n_common long, jaccard double"


@dataclass(frozen=True)
class _Files:
    """Files in ascending order of their first key: (first key, (path, rows, width), ...)."""

    pieces: list[tuple]

    def parts(self, keys: np.ndarray) -> Iterator[tuple]:
        """For each file that has some of ``keys``: where these are in ``keys``, its first key, and its contents."""
        piece = np.searchsorted([first for first, *_ in self.pieces], keys, "right") - 1
        for number in np.unique(piece):
            first, *files = self.pieces[number]
            yield np.flatnonzero(piece == number), first, *[map_vectors(*file) for file in files]


def _write(rows: DataFrame, key: str, order: list[str], put) -> _Files:
    """Write ``rows`` in ranges of ``key``, each by one call of ``put``, which returns its files."""
    ship_package(rows.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            part = pd.concat(held)
            yield pd.DataFrame({"first": [part[key].iloc[0]], "files": [[{"path": p, "rows": n, "width": w} for p, n, w in put(part)]]})

    found = (rows.repartitionByRange(math.ceil(rows.count() / FILE_ROWS) or 1, key).sortWithinPartitions(*order)
             .mapInPandas(write, "first long, files array<struct<path: string, rows: long, width: int>>").collect())
    return _Files(sorted((r["first"], *[tuple(file) for file in r["files"]]) for r in found))


def _lookups(row: np.ndarray, reader: np.ndarray, lists: _Files, n_books: int) -> tuple[np.ndarray, np.ndarray]:
    """``row * n_books + partner`` for all books of the rows' readers, ascending, and how often each occurs."""
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for there, _, (readers, places), (books, _) in lists.parts(reader):
        start, size = places[np.searchsorted(readers, reader[there])].astype(np.int64).T
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // LOOKED_UP)) + 1
        for some in np.split(np.arange(len(there)), cuts):
            length = size[some]
            at = np.repeat(start[some] - np.cumsum(length) + length, length) + np.arange(length.sum())
            found, n = np.unique(np.repeat(row[there[some]], length) * n_books + books[at], return_counts=True)
            keys.append(found)
            times.append(n)
    if len(keys) == 2:
        return keys[1], times[1]
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(at, np.concatenate(times), len(every)).astype(np.int64)


def _known(books: _Files, idx: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id, number of readers and mask of books."""
    ids, facts = np.empty(len(idx), np.int64), np.empty((len(idx), 1))
    for there, first, (own, own_facts) in books.parts(idx):
        ids[there], facts[there] = own[idx[there] - first], own_facts[idx[there] - first]
    n, mask = np.divmod(facts[:, 0].astype(np.int64), 1 << LARGE)
    return ids, n, mask


def _first_of_masks(books: DataFrame, k: int, least: int) -> dict[int, np.ndarray]:
    """For each mask, and each number of bits from ``least`` on, the ``k`` + 1 first partners with so many common bits."""
    place = F.row_number().over(Window.partitionBy("mask").orderBy("n", "idx"))
    first = (books.where(F.bit_count("mask") >= least).select("mask", "n", "idx").withColumn("place", place)
             .where(F.col("place") <= k + 1).orderBy("n", "idx").collect())
    masks, idx = np.array([r["mask"] for r in first], np.int64), np.array([r["idx"] for r in first], np.int64)
    return {mask: np.concatenate([idx[BITS[masks & mask] == bits][:k + 1] for bits in range(least, LARGE + 1)]) for mask in set(masks.tolist())}


def books_read_together(engaged: DataFrame, k: int = 10, min_common: int = 2, block_books: int = BLOCK_BOOKS) -> DataFrame:
    """The ``k`` books that share most readers with each book: book_id, rank, other_id, n_common, jaccard.

    ``engaged`` has user_id and book_id; repeats count once. jaccard is the number of common
    readers by that of readers of either book; equal values go to the lower other_id. Pairs with
    fewer than ``min_common`` common readers are left out, and so is beforehand every book with fewer readers.

    A task counts the partners of ``block_books`` books at a time.
    """
    spark = engaged.sparkSession
    shared_dir(spark)
    folder, least = new_work_path(spark, "co_reading"), max(min_common, 1)
    owned = engaged.select("user_id", "book_id").distinct().checkpoint(eager=True)
    sizes = owned.where("user_id is not null").groupBy("user_id").count()
    large = [r["user_id"] for r in sizes.orderBy(F.desc("count"), "user_id").limit(LARGE).collect()]
    bit = F.coalesce(*[F.when(F.col("user_id") == user, 1 << i) for i, user in enumerate(large)], F.lit(0))
    looked_up = F.when(bit == 0, F.col("user_id"))
    books = (owned.where("book_id is not null").groupBy("book_id")
             .agg(F.count("*").alias("n"), F.sum(bit).alias("mask"), F.collect_list(looked_up).alias("readers"))
             .where(F.col("n") >= least).checkpoint(eager=True))
    index = fit_index(books, "book_id", "idx").checkpoint(eager=True)
    books, n_books = books.join(index, "book_id").checkpoint(eager=True), index.count()

    def put_lists(part: pd.DataFrame) -> list[tuple[str, int, int]]:
        readers, start, size = np.unique(part["user_id"].to_numpy(), return_index=True, return_counts=True)
        return [(put_vectors(folder, readers, np.stack([start, size], axis=1)), len(readers), 2),
                (put_vectors(folder, part["idx"].to_numpy(), np.empty((len(part), 0))), len(part), 0)]

    def put_books(part: pd.DataFrame) -> list[tuple[str, int, int]]:
        facts = part["n"].to_numpy() * (1 << LARGE) + part["mask"].to_numpy()
        return [(put_vectors(folder, part["book_id"].to_numpy(), facts[:, None]), len(part), 1)]

    listed = owned.where(looked_up.isNotNull()).join(index, "book_id").select("user_id", "idx")
    lists = _write(listed, "user_id", ["user_id", "idx"], put_lists)
    table = _write(books.select("idx", "book_id", "n", "mask"), "idx", ["idx"], put_books)
    first = _first_of_masks(books, k, least)

    def best(own: np.ndarray, readers: pa.ListArray) -> pa.RecordBatch:
        row = np.repeat(np.arange(len(own)), readers.value_lengths().to_numpy())
        key, common = _lookups(row, readers.flatten().to_numpy(), lists, n_books)
        ids, n, mask = _known(table, own)
        others = [first.get(m, np.zeros(0, np.int64)) for m in mask.tolist()]
        more = np.repeat(np.arange(len(own)), [len(o) for o in others]) * n_books + np.concatenate(others)
        more = np.setdiff1d(more, key)
        key, common = np.append(key, more), np.append(common, np.zeros(len(more), np.int64))
        row, other = np.divmod(key, n_books)
        other_ids, other_n, other_mask = _known(table, other)
        common = common + BITS[mask[row] & other_mask]
        kept = (common >= least) & (other != own[row])
        row, other_ids, common, either = row[kept], other_ids[kept], common[kept], (n[row] + other_n - common)[kept]
        jaccard = common / either
        order = np.lexsort((other_ids, -jaccard, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order]) + 1
        order, place = order[place <= k], place[place <= k]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in (ids[row[order]], place.astype(np.int32), other_ids[order],
                                                                           common[order], jaccard[order])],
                                          names=["book_id", "rank", "other_id", "n_common", "jaccard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_books):
                block = batch.slice(at, block_books)
                yield best(block.column("idx").to_numpy().astype(np.int64), block.column("readers"))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return books.select("idx", "readers").repartition(tasks, "idx").mapInArrow(run, PARTNERS)
