"""Toxicity on invented texts; the insults are made-up words, so that only labels tell what they are."""

import random

import numpy as np
import pytest

from shelfwise.llm.toxicity import (ADDRESS, EVERY, FOLDS, Lexicon, learn_lexicon, learn_toxicity, score_toxicity, text_features)

INSULTS = ["grumbolt", "snarvex", "pliböck"]
SCHEMA = "doc_id long, text string, toxic int, score string"


def made_up(rng, toxic):
    words = ["".join(rng.choice(("ka", "lo", "mi", "ru", "te", "é")) for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(20, 200))]
    for _ in range(rng.randint(3, 6) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(("", "a", "en", "!")))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0), "an input column") for i in range(600)]
    rows += [rows[0], (600, None, 0, None), (601, "", 0, None), (602, "?! ... ***", None, None), (None, None, None, None),
             (603, made_up(rng, True) + " mi" * 300_000, None, None)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def test_held_out_texts(docs):
    seen = docs.doc_id % 3 > 0
    model = learn_toxicity(docs.where(seen), docs.where(seen).select("doc_id", "toxic"), per_class=200, trees=5)
    assert {w.rstrip("*")[:4] for w in model.lexicon.words} >= {"grum", "snar", "plib"}
    scored = score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "toxic", "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id % 3 == 0 and r.toxic is not None]
    assert np.mean([r.predicted == r.toxic for r in held_out]) > 0.97
    assert len({r.score for r in rows if r.doc_id == 0}) == 1


def test_copied_passages_count_once(spark):
    copied = "zamoro " + " ".join(f"word{i}" for i in range(50))
    rows = [(copied, 1, i % FOLDS) for i in range(40)] + [(f"grumbolt tail{i}", 1, i % FOLDS) for i in range(40)]
    rows += [(f"plain{i} text{i} here", 0, i % FOLDS) for i in range(200)]
    words = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int, fold int")).words
    assert "grumbolt" in words and "zamoro" not in words


def test_features_against_plain_counts(spark):
    lexicon = Lexicon(["idiot", "scum", "snar*"], np.tile([[1.0], [2.0], [4.0]], FOLDS + 1))
    texts = ["You IDIOT, 1d1ot!", "a (scum) b?", "snarvex snar", "", None, "x" * 10 + " y" * 80 + " scum"]
    docs = spark.createDataFrame([(i, t, EVERY) for i, t in enumerate(texts)], "doc_id int, text string, fold int")
    got = {r.doc_id: r.features for r in text_features(docs, lexicon).collect()}
    words = [3, 3, 2, 1, 1, 82]
    for i, total in enumerate([2, 2, 4, 0, 0, 2]):
        assert got[i][1] == pytest.approx(total / words[i]) and got[i][2] == pytest.approx(np.log1p(total))
    assert "you" in ADDRESS and got[0][4] == pytest.approx(np.log1p(2)) and got[1][4] == 0
    assert got[0][5] == pytest.approx(1 / 3) and got[0][8] == pytest.approx(1 / 3) and got[0][9] == pytest.approx(1 / 3)
    assert got[3] == got[4] == [0.0] * 11


def test_no_labels_and_no_documents(spark, docs):
    labels = docs.select("doc_id", "toxic")
    assert learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert learn_toxicity(docs.where("false"), labels) is None
    assert {(r.score, r.predicted) for r in score_toxicity(docs, None).collect()} == {(0.0, 0)}
    assert score_toxicity(docs.where("false"), None).collect() == []
