"""Near words against a comparison of all pairs; all words here are made up for the tests."""

import collections
import random

import pytest

from shelfwise.llm.spelling import letter_runs, spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, ratio=5):
    out, form = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        out[word] = [form[word], n, len(others), counts[best] if form[word] else None]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word].insert(1, root)
    return {(w, *v) for w, v in out.items()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(4)
    words = {"aaaaaa": 700, "aaaaaaa": 100, "aaaaaaaa": 9, "aaabaaaa": 6, "étéété": 40, "étéétée": 40, "ëtéété": 8}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 9)))
        words[word] = rng.choice((5, 6, 30, 200))
    return words


def test_variants_match_a_comparison_of_all_pairs(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    rows += [("short",)] * 9 + [("seldomly",)] * 4 + [(None,)] * 9
    random.Random(1).shuffle(rows)
    got = spelling_variants(spark.createDataFrame(rows, "word string"))
    assert got.columns == COLUMNS
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(plain(counts))


def test_groups_may_span_batches(spark, counts):
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    try:
        assert set(map(tuple, spelling_variants(rows).collect())) == plain(counts)
    finally:
        spark.conf.set(name, before)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été à-la2carte ÉTÉ"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    assert sorted(tuple(r) for r in letter_runs(docs).where("doc_id is not null").collect()) == sorted(
        [(1, "Été"), (1, "à"), (1, "la"), (1, "carte"), (1, "ÉtÉ")])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
