"""Scoring readers against the whole training catalogue with a factor model.

A factor model is two DataFrames: readers ``(user_id, features)`` and books
``(book_id, features[, bias])``; score = user . book (+ book bias).

Whole-catalogue work (top-k lists, per-reader AUC) is users x books. The books' factors
are written once to files that tasks map into memory; each task runs a block of readers over
all of them and keeps only a running top k, or the readers' rank sums. Neither books nor
pairs are shuffled, and memory follows the block sizes.

Reported scores use one arithmetic: float64 products summed in index order, then the book
bias. The JVM ``dot`` expression and the NumPy kernels therefore agree bit for bit, which
matters for ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import standin_factors
from shelfwise.functions.vectors import dot
from shelfwise.sources.factor_file import FactorFile, matrix, write_factor_file

READER_ROWS = 1024
BOOK_ROWS = 8192
TILE_ROWS = 64  # readers whose scores of a chunk of books are held at a time
BINS = 8192


# ---------------------------------------------------------------- factor models

def standin_model(train_rows: DataFrame, dim: int = 4, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Fixed factors for the training readers and books (exact oracle scoring)."""
    users = train_rows.select("user_id").distinct().withColumn("features", standin_factors("user_id", "u", dim, seed))
    items = train_rows.select("book_id").distinct().withColumn("features", standin_factors("book_id", "i", dim, seed))
    return users, items


def _with_bias(items: DataFrame) -> DataFrame:
    if "bias" in items.columns:
        return items.select("book_id", "features", F.coalesce(F.col("bias").cast("double"), F.lit(0.0)).alias("bias"))
    return items.select("book_id", "features", F.lit(0.0).alias("bias"))


def score_expr(user_features="uf", item_features="if_", bias="bias"):
    return dot(user_features, item_features) + F.col(bias)


def predict_ratings(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Score the distinct (user_id, book_id) pairs; pairs with an unknown side are dropped."""
    items = _with_bias(items)
    return (pairs.select("user_id", "book_id").distinct()
            .join(users.select("user_id", F.col("features").alias("uf")), "user_id")
            .join(items.select("book_id", F.col("features").alias("if_"), "bias"), "book_id")
            .select("user_id", "book_id", score_expr().alias("prediction")))


def join_predictions(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """One row per actual row whose pair was scored (a pair repeated m times gives m rows)."""
    return actual.select("user_id", "book_id", "rating").join(
        predictions.select("user_id", "book_id", "prediction"), ["user_id", "book_id"]
    ).select("user_id", "book_id", "prediction", "rating")


def rmse(joined: DataFrame) -> DataFrame:
    """sqrt(mean((prediction - rating)^2)) and the scored count; null RMSE when empty."""
    err = (F.col("prediction") - F.col("rating")).cast("double")
    return joined.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored"))


# ---------------------------------------------------------------- scoring all books

def _exact(readers: np.ndarray, books: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Dot products of given pairs, summed in index order like ``dot``."""
    total = np.zeros(len(rows))
    for j in range(readers.shape[1]):
        total += readers[rows, j] * books[columns, j]
    return total


def _norms(vectors: np.ndarray) -> np.ndarray:
    every = np.arange(len(vectors))
    return np.sqrt(_exact(vectors, vectors, every, every))


def _slack(scores: np.ndarray) -> float:
    """More than rounding can change in a matrix product."""
    return 1e-11 * (1.0 + np.abs(scores).max(initial=0.0))


def _spots(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true cells, found eight cells at a time."""
    flat = flags.ravel()
    if flat.size % 8:
        return np.nonzero(flags)
    cells = (np.flatnonzero(flat.view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return np.divmod(cells[flat[cells]], flags.shape[1])


def _single(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in single precision, unless their products could leave its range."""
    return [m.astype(np.float32) for m in matrices] if all(np.abs(m).max(initial=0.0) < 1e15 for m in matrices) else list(matrices)


def _error(width: int) -> float:
    """Bound of a single-precision product's error, as a share of the product of both vectors' lengths."""
    return (width + 8) * 2.0 ** -23


def _groups(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct vectors, and for each row the number of its own."""
    distinct, own = np.unique(vectors, axis=0, return_inverse=True)
    return distinct, own.reshape(-1)


class ReaderBooks:
    """(reader, book) pairs of a block, by book, so that each chunk of books finds its own."""

    def __init__(self, lists: pa.Array):
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        books = lists.flatten().to_numpy(zero_copy_only=False)
        self.order = np.argsort(books, kind="stable")
        self.rows, self.books = np.repeat(np.arange(len(lists)), sizes)[self.order], books[self.order]

    def within(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, reader and place in ``ids`` of the pairs whose book is there."""
        first, last = np.searchsorted(self.books, [ids[0], ids[-1] + 1])
        at = np.searchsorted(ids, self.books[first:last])
        there = np.flatnonzero(ids[at] == self.books[first:last])
        return first + there, self.rows[first:last][there], at[there]


def _best(vectors: np.ndarray, chunks: Iterator, k: int, cosine: bool, left_out: ReaderBooks,
          decimals: int | None = None) -> tuple[np.ndarray, ...]:
    """Reader, position, book and score of each reader's ``k`` best books.

    A matrix product in single precision finds the few books that may be among the best so far, and
    only these are scored exactly. ``least`` is each reader's k-th best score when candidates were
    last ranked, which happens each time that ``k`` more for each reader have come together.
    """
    row, book, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least, own, found = np.full(len(vectors), -np.inf), _norms(vectors), []
    mine = vectors / own[:, None] if cosine else np.hstack([vectors, np.ones((len(vectors), 1))])
    reach = _norms(mine) * _error(mine.shape[1])

    def ranked() -> tuple[np.ndarray, ...]:
        rows, books, scores = [np.concatenate(x) for x in zip((row, book, score), *found)]
        order = np.lexsort((books, -scores, rows))
        rows, books, scores = rows[order], books[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < k
        full = place == k - 1
        least[rows[full]] = scores[full]
        found.clear()
        return rows[kept], books[kept], scores[kept]

    for ids, factors, bias in chunks:
        sizes = _norms(factors) if cosine else None
        theirs = factors / sizes[:, None] if cosine else np.hstack([factors, bias[:, None]])
        slack = reach * np.nanmax(_norms(theirs), initial=0.0) + (0 if decimals is None else 10.0 ** -decimals)
        left, right = _single(mine, theirs)
        _, seen, at = left_out.within(ids)
        for top in range(0, len(vectors), TILE_ROWS):
            rough, off = left[top:top + TILE_ROWS] @ right.T, slack[top:top + TILE_ROWS]
            here = (seen >= top) & (seen < top + TILE_ROWS)
            rough[seen[here] - top, at[here]] = -np.inf
            floor = np.nextafter((least[top:top + TILE_ROWS] - off).astype(rough.dtype), -np.inf, dtype=rough.dtype)
            maybe = rough > floor[:, None]
            if k < len(ids) and np.count_nonzero(maybe) > 4 * k * len(rough):
                maybe &= rough > (np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] - 3 * off).astype(rough.dtype)[:, None]
            r, c = _spots(maybe)
            r += top
            exact = _exact(vectors, factors, r, c)
            exact = exact / (own[r] * sizes[c]) if cosine else exact + bias[c]
            found.append((r, ids[c], exact if decimals is None else np.round(exact, decimals) + 0.0))
        if sum(len(r) for r, _, _ in found) >= k * len(vectors):
            row, book, score = ranked()
    row, book, score = ranked()
    return row, np.arange(len(row)) - np.searchsorted(row, row) + 1, book, score


def _best_for_all(vectors: np.ndarray, chunks: Iterator, k: int, cosine: bool, decimals: int | None) -> tuple[np.ndarray, ...]:
    """``_best`` without books to leave out; readers with the same vector share one search."""
    distinct, own = _groups(vectors)
    row, place, book, score = _best(distinct, chunks, k, cosine, ReaderBooks(pa.nulls(len(distinct), pa.list_(pa.int64()))), decimals)
    ends = np.searchsorted(row, np.arange(len(distinct) + 1))
    sizes = np.diff(ends)[own]
    at = np.arange(sizes.sum()) + np.repeat(ends[own] - np.cumsum(sizes) + sizes, sizes)
    return np.repeat(np.arange(len(own)), sizes), place[at], book[at], score[at]


def dealt(readers: DataFrame, key: str = "user_id") -> DataFrame:
    """``readers`` over all tasks: few bytes, but much work for each.

    They are dealt by a hash of ``key``. Where a join or a group-by has dealt rows by the key itself, Spark
    leaves a second such exchange out, and then merges the small partitions of the first into a few tasks.
    """
    return readers.repartition(int(readers.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(key))


def top_k(users: DataFrame, items: DataFrame, k: int, exclude: DataFrame | None = None, metric: str = "dot",
          group_col: str | None = None, skip_same_id: bool = False, decimals: int | None = None,
          reader_rows: int = READER_ROWS, book_rows: int = BOOK_ROWS) -> DataFrame:
    """Each reader's ``k`` best books: (user_id, pos, book_id, score).

    Order is score descending, then book_id ascending. ``exclude`` holds (user_id, book_id)
    pairs that may not be recommended; a reader's pairs travel as one list, which the
    catalogue bounds. ``skip_same_id`` drops pairs whose two ids are equal. Scores are rounded to
    ``decimals`` before they are ranked. A ``k`` above the catalogue returns all of it. Readers absent from ``users`` get no rows.
    ``metric='cosine'`` scores a.b / (|a| |b|) instead of the dot product plus bias. With
    ``group_col`` (an integer) on both sides, readers are only scored against books of the
    same group; a reader may sit in several groups, a book in one.

    The books are written once as files (see ``sources.factor_file``). Every task runs its
    readers, ``reader_rows`` at a time, over all of them, ``book_rows`` at a time.
    """
    books = write_factor_file(items, group_col)
    group = F.col(group_col).cast("long") if group_col else F.lit(0).cast("long")
    readers = users.select("user_id", group.alias("grp"), F.col("features").cast("array<double>").alias("features"))
    if exclude is None:
        readers = readers.withColumn("seen", F.array().cast("array<bigint>"))
    else:
        readers = readers.join(exclude.groupBy("user_id").agg(F.collect_set(F.col("book_id").cast("long")).alias("seen")),
                               "user_id", "left")
    if skip_same_id:
        readers = readers.withColumn("seen", F.array_append(F.coalesce("seen", F.array().cast("array<bigint>")), F.col("user_id")))
    ordered = dealt(readers).sortWithinPartitions("grp") if group_col else dealt(readers)
    all_allowed = exclude is None and not skip_same_id

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("grp").to_numpy()
            cuts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1, append=groups[-1:] + 1))
            for first, last in zip(cuts, cuts[1:]):
                for at in range(first, last, reader_rows):
                    block = batch.slice(at, min(reader_rows, last - at))
                    vectors, chunks = matrix(block.column("features")), books.chunks(book_rows, groups[first])
                    if all_allowed:
                        row, place, book, score = _best_for_all(vectors, chunks, k, metric == "cosine", decimals)
                    else:
                        row, place, book, score = _best(vectors, chunks, k, metric == "cosine", ReaderBooks(block.column("seen")), decimals)
                    yield pa.RecordBatch.from_arrays(
                        [block.column("user_id").take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(book), pa.array(score)],
                        names=["user_id", "pos", "book_id", "score"])

    best = ordered.mapInArrow(run, "user_id long, pos int, book_id long, score double")
    if group_col is None:
        return best
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "book_id")
    return best.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)


# ---------------------------------------------------------------- AUC by rank sums

def _below(vectors: np.ndarray, books: FactorFile, book_rows: int, positives: ReaderBooks) -> tuple[np.ndarray, np.ndarray]:
    """For each reader the positives among ``books``, and the sum of how many books score below each of them.

    A book with an equal score counts one half. The first pass over the files scores the
    positives, the second one places every book's score among them: a table for each reader says
    how many positives lie above a range of scores, and only books in a range that holds a
    positive are scored exactly. Readers with very many positives, or with the same vector as others,
    sort the books' scores instead and look their positives up.
    """
    scores, longest = np.full(len(positives.books), np.nan), 0.0
    for ids, factors, bias in books.chunks(book_rows):
        pair, row, at = positives.within(ids)
        scores[pair] = _exact(vectors, factors, row, at) + bias[at]
        longest = max(longest, _norms(np.hstack([factors, bias[:, None]])).max(initial=0.0))
    known = ~np.isnan(scores)
    reader, scores = positives.rows[known], scores[known]
    found, below = np.bincount(reader, minlength=len(vectors)), np.zeros(len(vectors))
    distinct, own = _groups(vectors)
    alone = (np.bincount(own)[own] == 1) & (found <= BINS // 16)
    for few, count in ((alone, _below_by_table), (~alone, _below_by_order)):
        chosen = few[reader]
        if chosen.any():
            below += count(vectors, books.chunks(book_rows), reader[chosen], scores[chosen], longest, own)
    return found, below


def _below_by_table(vectors: np.ndarray, chunks: Iterator, reader: np.ndarray, scores: np.ndarray, longest: float,
                    own: np.ndarray) -> np.ndarray:
    order = np.lexsort((scores, reader))
    scores, (rows, starts, row) = scores[order], np.unique(reader[order], return_index=True, return_inverse=True)
    ends = np.append(starts[1:], len(scores))
    low, high = scores[starts], scores[ends - 1]
    mine = np.hstack([vectors[rows], np.ones((len(rows), 1))])
    error = _error(mine.shape[1] + 1) * (_norms(mine) * longest + np.abs(low) + np.abs(high)) + 1e-30
    width = np.maximum((high - low) / (BINS - 5), 8 * error)
    # A book's place in the table is its score in units of ``width``, from 2 for the lowest positive.
    mine = np.hstack([mine, -low[:, None]]) / width[:, None]
    mine[:, -1] += 2
    place = (scores - low[row]) / width[row] + 2
    above = np.zeros((len(rows), BINS), np.int32)
    np.add.at(above, (row, place.astype(np.int64) - 1), 1)
    above = np.cumsum(above[:, ::-1], axis=1, dtype=np.int32)[:, ::-1].copy()
    for shift in (-0.25, 0.25):
        above[row, (place + shift).astype(np.int64)] = -1
    placed, sums = row + 1j * scores, np.zeros(len(rows))  # complex numbers are ordered by reader, then by score
    for _, factors, bias in chunks:
        left, right = _single(mine, np.hstack([factors, bias[:, None], np.ones((len(bias), 1))]))
        for top in range(0, len(rows), TILE_ROWS):
            bins = (left[top:top + TILE_ROWS] @ right.T).astype(np.intp)
            counts = np.empty(bins.shape, np.int32)
            for table, at, out in zip(above[top:top + TILE_ROWS], bins, counts):
                table.take(at, mode="clip", out=out)
            r, c = _spots(counts < 0)
            sums[top:top + TILE_ROWS] += counts.sum(axis=1, dtype=np.int64) + np.bincount(r, minlength=len(bins))
            r += top
            exact = r + 1j * (_exact(vectors, factors, rows[r], c) + bias[c])
            less = np.searchsorted(placed, exact, "left") + np.searchsorted(placed, exact, "right")
            sums += np.bincount(r, ends[r] - less / 2, minlength=len(rows))
    total = np.zeros(len(vectors))
    total[rows] = sums
    return total


def _below_by_order(vectors: np.ndarray, chunks: Iterator, reader: np.ndarray, scores: np.ndarray, longest: float,
                    own: np.ndarray) -> np.ndarray:
    order = np.lexsort((scores, own[reader]))
    reader, scores = reader[order], scores[order]
    starts = np.unique(own[reader], return_index=True)[1]
    less = np.zeros(len(scores))
    lines = list(zip(starts, np.append(starts[1:], len(scores))))
    for _, factors, bias in chunks:
        for a, b in lines:
            line = np.sort(factors @ vectors[reader[a]] + bias)
            slack = _slack(line)
            less[a:b] += np.searchsorted(line, scores[a:b] - slack, "left") + np.searchsorted(line, scores[a:b] + slack, "right")
    return np.bincount(reader, less / 2, minlength=len(vectors))


def user_auc(users: DataFrame, items: DataFrame, positives: DataFrame, group_col: str | None = None,
             reader_rows: int = READER_ROWS, book_rows: int = BOOK_ROWS) -> DataFrame:
    """Per-reader ROC AUC of the model over all books of ``items``.

    ``positives`` are (user_id, book_id) pairs, optionally tagged by ``group_col`` (for
    example the split) to score several positive sets in one pass; books outside
    ``items`` are ignored and every other catalogue book is a negative. With ties
    counting one half, AUC = (sum over positives of #books scoring below + half the
    #books tied, itself included - P^2/2) / (P*N); this equals the rank-sum formula and
    needs no exclusion of positives from the negatives. Null when N is 0; readers without
    positives in ``items`` get no row. Output: user_id[, group_col], auc, n_pos, n_neg.
    """
    books = write_factor_file(items)
    grp = F.col(group_col).cast("string") if group_col else F.lit("")
    sets = positives.groupBy("user_id", grp.alias("grp")).agg(F.collect_set(F.col("book_id").cast("long")).alias("books"))
    readers = dealt(users.select("user_id", F.col("features").cast("array<double>").alias("features")).join(sets, "user_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), reader_rows):
                block = batch.slice(at, reader_rows)
                found, below = _below(matrix(block.column("features")), books, book_rows, ReaderBooks(block.column("books")))
                yield pa.RecordBatch.from_arrays([block.column("user_id"), block.column("grp"), pa.array(below), pa.array(found)],
                                                 names=["user_id", "grp", "below", "n_pos"])

    sums = readers.mapInArrow(run, "user_id long, grp string, below double, n_pos long").where("n_pos > 0")
    n_neg = F.lit(books.size).cast("long") - F.col("n_pos")
    auc = (F.col("below") - F.col("n_pos").cast("double") ** 2 / 2) / (F.col("n_pos") * n_neg)
    keys = ["user_id"] + ([F.col("grp").alias(group_col)] if group_col else [])
    return sums.select(*keys, F.when(n_neg > 0, auc).alias("auc"), "n_pos", n_neg.alias("n_neg"))


# ---------------------------------------------------------------- ranking metrics

def ranking_metrics(recs: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """Per truth reader: precision@k (hits in the first k / k) and average precision.

    AP = (sum over hits of hits-so-far / position) / |relevant|; both are 0 for an empty
    relevant set or a reader without recommendations. Readers with recommendations but
    no truth are left out. Output: user_id, precision, ap.
    """
    relevant = truth.select("user_id", F.explode("relevant").alias("book_id"))
    hits = recs.select("user_id", "pos", "book_id").join(relevant, ["user_id", "book_id"])
    w = Window.partitionBy("user_id").orderBy("pos")
    per_user = (hits.withColumn("_nth", F.row_number().over(w))
                .groupBy("user_id").agg(
                    F.count(F.when(F.col("pos") <= k, 1)).alias("_hits_k"),
                    F.sum(F.col("_nth") / F.col("pos")).alias("_ap_sum")))
    size = F.size("relevant")
    return truth.select("user_id", size.alias("_r")).join(per_user, "user_id", "left").select(
        "user_id",
        (F.coalesce(F.col("_hits_k"), F.lit(0)) / F.lit(float(k))).alias("precision"),
        F.when(F.col("_r") > 0, F.coalesce(F.col("_ap_sum"), F.lit(0.0)) / F.col("_r")).otherwise(F.lit(0.0)).alias("ap"))


def mean_average_precision(recs: DataFrame, truth: DataFrame, k: int = 500) -> DataFrame:
    per_user = ranking_metrics(recs, truth, k)
    return per_user.agg(F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"), F.count(F.lit(1)).alias("n_users"))


def precision_at_k(recs: DataFrame, truth: DataFrame, k: int = 500) -> DataFrame:
    per_user = ranking_metrics(recs, truth, k)
    return per_user.agg(F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision"),
                        F.lit(k).cast("int").alias("k"), F.count(F.lit(1)).alias("n_users"))
