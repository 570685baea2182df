"""Model quality and model laws on the planted-taste fixture."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planted import planted_events
from shelfwise.models.tsne import Neighbourhood, _nodes, repulsion, tsne
from shelfwise.operators import scoring, splits
from shelfwise.plans.models import evaluate_warp, evaluate_warp_outputs, fit_warp_on_split
from shelfwise.sources.factor_file import write_factor_file


@pytest.fixture(scope="module")
def planted_split(spark):
    return splits.labelled_split(planted_events(spark), fraction=1.0).checkpoint(eager=True)


def test_planted_split_sizes(planted_split):
    sizes = {r["split"]: r["count"] for r in planted_split.groupBy("split").count().collect()}
    assert sizes == {"train": 14862, "val": 1881, "test": 1301}


def _oracle_auc(spark, matrices, planted_split):
    users = planted_split.select("user_id").distinct()
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda j: (j == F.col("k") % 4).cast("double"))
    readers = users.select(F.col("user_id"), F.col("user_id").alias("k")).select("user_id", one_hot.alias("features"))
    books = planted_split.select("book_id").distinct()
    items = books.select(F.col("book_id"), F.col("book_id").alias("k")).select("book_id", one_hot.alias("features"))
    val = splits.warm_split(planted_split).where("split = 'val'")
    return scoring.user_auc(readers, items, val).agg(F.avg("auc")).first()[0]


def test_warp_learns_planted_tastes_and_reproduces(spark, planted_split):
    matrices, users, books = fit_warp_on_split(planted_split)
    trained = {r["metric"]: r["value"] for r in evaluate_warp(matrices, users, books).collect()}
    m0, u0, b0 = fit_warp_on_split(planted_split, epochs=0)
    untrained = {r["metric"]: r["value"] for r in evaluate_warp(m0, u0, b0).collect()}
    oracle = _oracle_auc(spark, matrices, planted_split)
    for split in ("train", "val", "test"):
        assert 0.0 <= trained[f"auc_{split}"] <= 1.0
    assert trained["auc_val"] > untrained["auc_val"] + 0.1
    # The ideal match-first ranker is the ceiling here (seen books count as negatives).
    assert trained["auc_val"] > 0.9 * oracle
    _, again_u, again_b = fit_warp_on_split(planted_split, epochs=2)
    _, same_u, same_b = fit_warp_on_split(planted_split, epochs=2)
    assert sorted(map(tuple, again_b.collect())) == sorted(map(tuple, same_b.collect()))


def test_warp_ranks_unseen_books_of_clear_tastes(spark):
    clear = splits.labelled_split(planted_events(spark, off_taste=0.02), fraction=1.0).checkpoint(eager=True)
    value = {r["metric"]: r["value"] for r in evaluate_warp(*fit_warp_on_split(clear)).collect()}
    assert value["auc_val"] > 0.7


def test_warp_does_not_depend_on_the_layout(spark, planted_split):
    layouts = []
    for rows_per_chunk in (500, 100_000):
        _, _, books = fit_warp_on_split(planted_split, epochs=2, rows_per_chunk=rows_per_chunk)
        layouts.append(np.array([[*r["features"], r["bias"]] for r in books.orderBy("book_idx").collect()]))
    assert np.allclose(*layouts, atol=1e-4)


def test_warp_evaluates_written_splits_without_test_readers(spark, planted_split, scratch):
    for split, rows in {"train": "split = 'train'", "val": "split = 'val'", "test": "false"}.items():
        planted_split.where(rows).select("user_id", "book_id", "rating").write.parquet(f"{scratch}/{split}")
    got = evaluate_warp_outputs(spark, *[f"{scratch}/{s}" for s in ("train", "val", "test")], epochs=1)
    value = {r["metric"]: r["value"] for r in got.collect()}
    assert set(value) == {"auc_train", "auc_val", "auc_test", "precision_at_10"}
    assert value["auc_val"] is not None and value["auc_test"] is None


@pytest.mark.parametrize("n", [400, 6000])
def test_tsne_keeps_planted_clusters_apart(spark, n):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20)) * 4.0
    rows = [(i * 3, (centres[i % 4] + rng.normal(size=20) * 0.3).tolist()) for i in range(n)]
    points = spark.createDataFrame(rows, "id long, features array<double>")
    layout = {r["id"]: (r["x"], r["y"]) for r in tsne(points, iterations=250).collect()}
    xy = np.array([layout[i * 3] for i in range(n)])
    label = np.arange(n) % 4
    centroids = np.stack([xy[label == c].mean(axis=0) for c in range(4)])
    spread = np.mean([np.linalg.norm(xy[label == c] - centroids[c], axis=1).mean() for c in range(4)])
    gaps = [np.linalg.norm(centroids[a] - centroids[b]) for a in range(4) for b in range(a + 1, 4)]
    assert min(gaps) > 2 * spread


@pytest.mark.parametrize("copies", [1, 20])
def test_tsne_affinities_follow_from_what_each_point_keeps(spark, copies):
    n, perplexity, k = 300, 17.0, 51
    x = np.tile(np.random.default_rng(8).normal(size=(n // copies, 5)), (copies, 1))
    rows = [(i, v.tolist(), float(v @ v)) for i, v in enumerate(x)]
    points = write_factor_file(spark.createDataFrame(rows, "book_id long, features array<double>, bias double"))
    near = Neighbourhood(points, 2.0 ** -35)
    kept = np.concatenate([near.kept(0, 100, perplexity), near.kept(100, n, perplexity)])
    edges, sizes = near.affinities(0, n, kept)
    got = np.zeros((n, n))
    got[np.repeat(np.arange(n), sizes), edges["other"]] = edges["p"]
    d2 = np.round(((x[:, None] - x[None]) ** 2).sum(axis=2), 9)
    np.fill_diagonal(d2, np.inf)
    p = np.zeros((n, n))
    for i in range(n):
        nearest = np.lexsort((np.arange(n), d2[i]))[:k]
        low, high = 0.0, 1e6
        for _ in range(100):
            beta = (low + high) / 2
            q = np.exp(-beta * (d2[i, nearest] - d2[i, nearest].min()))
            q /= q.sum()
            low, high = (beta, high) if -(q * np.log(np.maximum(q, 1e-300))).sum() > np.log(perplexity) else (low, beta)
        p[i, nearest] = q
    assert np.allclose(got, (p + p.T) / (2 * n), atol=1e-8)


@pytest.mark.parametrize("spacing, error", [(0.25, 0.1), (0.0625, 0.01)])
def test_tsne_repulsion_nears_the_sum_over_all_pairs(spacing, error):
    y = np.random.default_rng(5).normal(size=(300, 2)) * 6
    node, share = _nodes(y, spacing)
    got = repulsion(*np.concatenate(node).T, np.concatenate(share), spacing).at(y)
    d = y[:, None] - y[None]
    close = 1 / (1 + (d ** 2).sum(axis=2))
    expected = (d * close[..., None] ** 2).sum(axis=1) / (close.sum() - len(y))
    assert np.abs(got - expected).max() < error * np.abs(expected).max()
