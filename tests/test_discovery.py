"""Recommendations without a fitted model: folded-in readers and books read together; rows are invented."""

import collections
import itertools
import random

import numpy as np
import pytest

from shelfwise.operators.co_reading import books_read_together
from shelfwise.operators.fold_in import fold_in
from shelfwise.operators.scoring import top_k


@pytest.fixture(scope="module")
def ratings():
    """A reader who shelves nearly everything, many ordinary ones, and repeated rows."""
    rng = random.Random(3)
    rows = [(4000000000123, b, 1 + b % 5) for b in range(60)]
    rows += [(u, b, rng.randint(1, 5)) for u in range(40) for b in rng.sample(range(70), rng.randint(1, 12))]
    return rows


@pytest.mark.parametrize("block_books", [7, 1000])
def test_books_read_together(spark, ratings, block_books):
    owners = collections.defaultdict(set)
    for user, book, _ in ratings:
        owners[book].add(user)
    expected = set()
    for book in owners:
        near = [(-len(owners[book] & owners[o]) / len(owners[book] | owners[o]), o, len(owners[book] & owners[o]))
                for o in owners if o != book and len(owners[book] & owners[o]) >= 2]
        expected |= {(book, rank, o, n, -j) for rank, (j, o, n) in enumerate(sorted(near)[:10], 1)}
    rows = spark.createDataFrame(ratings + ratings[:30], "user_id long, book_id long, rating int")
    assert set(map(tuple, books_read_together(rows, block_books=block_books).collect())) == expected


def test_folded_in_readers_solve_their_equation_and_get_new_books(spark, ratings):
    rng = np.random.default_rng(1)
    factors = {b: rng.normal(size=4) for b in range(65)}
    books = spark.createDataFrame([(b, f.tolist()) for b, f in factors.items()], "book_id long, features array<double>")
    rows = spark.createDataFrame(ratings + [(77, 69, 5)], "user_id long, book_id long, rating int")
    readers = fold_in(rows, books).checkpoint()
    got = {r.user_id: np.array(r.features) for r in readers.collect()}
    rated = {u: [(b, r) for _, b, r in group if b in factors]
             for u, group in itertools.groupby(sorted(ratings), key=lambda r: r[0])}
    assert set(got) == {u for u, pairs in rated.items() if pairs}
    for user, x in got.items():
        y, r = np.stack([factors[b] for b, _ in rated[user]]), np.array([r for _, r in rated[user]])
        assert np.allclose((y.T @ y + 0.01 * len(r) * np.eye(4)) @ x, y.T @ r)
    best = collections.defaultdict(list)
    for r in top_k(readers, books, 5, exclude=rows, decimals=1, book_rows=16).orderBy("user_id", "pos").collect():
        best[r.user_id].append((r.book_id, r.score))
    for user, x in got.items():
        seen = {b for b, _ in rated[user]}
        scores = sorted((-round(float(f @ x), 1) + 0.0, b) for b, f in factors.items() if b not in seen)
        assert [(b, pytest.approx(-s)) for s, b in scores[:5]] == best[user]


def test_books_read_together_by_readers_of_most_books(spark):
    """Several readers own nearly all books: pairs of books are many, yet no plan node makes a row of each."""
    rng = random.Random(5)
    rows = [(u, b) for u in range(10) for b in range(400) if rng.random() < 0.8] + [(100 + u, b) for u in range(60) for b in rng.sample(range(420), 4)]
    owners = collections.defaultdict(set)
    for user, book in rows:
        owners[book].add(user)
    expected = set()
    for book in owners:
        near = [(-len(owners[book] & owners[o]) / len(owners[book] | owners[o]), o, len(owners[book] & owners[o]))
                for o in owners if o != book and len(owners[book] & owners[o]) >= 2]
        expected |= {(book, rank, o, n, -j) for rank, (j, o, n) in enumerate(sorted(near)[:10], 1)}
    found = books_read_together(spark.createDataFrame(rows, "user_id long, book_id long"))
    assert set(map(tuple, found.collect())) == expected
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
