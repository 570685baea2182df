"""Hand-made inputs for the definitions that are easy to get subtly wrong."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shelfwise.operators import encoding, scoring, splits
from shelfwise.operators.ranking import GROUP_SIZE, RANK, range_parts, rank_within
from shelfwise.operators.shelf_state import current_shelf_state, upsert_shelf_state
from shelfwise.sources.tables import SHELF_EVENTS


def _events(spark, rows):
    return spark.createDataFrame(rows, SHELF_EVENTS)


def test_current_state_precedence_and_repeats(spark):
    t = dt.datetime(2015, 1, 1)
    later = t + dt.timedelta(days=1)
    rows = [(1, 10, 0, 0, 0, t, t), (1, 10, 1, 4, 1, later, later), (1, 10, 1, 4, 1, later, later),
            (1, 10, 1, 3, 1, later, t), (1, 11, 1, None, 1, t, t), (1, 11, 1, 2, 1, t, t),
            (None, 12, 1, 1, 1, t, t), (2, None, 1, 1, 1, t, t)]
    state = {(r["user_id"], r["book_id"]): (r["rating"], r["updated_at"])
             for r in current_shelf_state(_events(spark, rows)).collect()}
    assert state == {(1, 10): (4, later), (1, 11): (2, t)}


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    events = spark.read.schema(SHELF_EVENTS).parquet(f"{sf001}/shelf_events.parquet")
    cut = events.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    old = events.where(F.unix_micros("ingested_at") <= cut)
    new = events.where(F.unix_micros("ingested_at") > cut)
    merged = upsert_shelf_state(current_shelf_state(old), new)
    twice = upsert_shelf_state(merged, new)
    direct = current_shelf_state(events)
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0
    assert twice.exceptAll(direct).count() == 0 and direct.exceptAll(twice).count() == 0
    shuffled = current_shelf_state(events.repartition(7))
    assert shuffled.exceptAll(direct).count() == 0


def test_holdout_sizes_and_threshold(spark):
    rows = []
    for user, n in ((1, 10), (2, 11), (3, 12)):
        rows += [(user, b, 3) for b in range(n)]
    df = spark.createDataFrame(rows, "user_id long, book_id long, rating int")
    assert sorted(r["user_id"] for r in splits.user_activity(df).collect()) == [2, 3]
    cohorts = df.select("user_id").distinct().withColumn("cohort", F.lit("val"))
    labelled = splits.holdout_per_user(splits.active_user_rows(df), cohorts)
    to_train = {r["user_id"]: r["n"] for r in labelled.where("split = 'train'").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert to_train == {2: 5, 3: 6}


def test_rank_within_matches_window_with_hot_group(spark):
    rows = [(0, i % 997, i) for i in range(3000)] + [(g, (g * 7 + i) % 13, i) for g in range(1, 40) for i in range(g)]
    df = spark.createDataFrame(rows, "g long, x long, id long")
    ranked = rank_within(df, ["g"], ["x"])
    window = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy("x")) - 1) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    got = sorted((r["id"], r["g"], r[RANK], r[GROUP_SIZE]) for r in ranked.collect())
    want = sorted((r["id"], r["g"], r["r"], r["n"]) for r in window.collect())
    assert got == want


def test_rank_parts_stay_even_with_an_outlier_and_equal_counts(spark):
    ids = spark.range(4000).select(F.when(F.col("id") == 7, 4 * 10**12).otherwise(F.col("id")).alias("id"),
                                   F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id")).alias("count"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for keys in (["id"], ["count", "id"]):
            sizes = [r["count"] for r in range_parts(ids, keys).groupBy("_rk_part").count().collect()]
            assert len(sizes) > 1 and max(sizes) < 3 * 4000 / len(sizes)
            ranks = [r[RANK] for r in rank_within(ids, [], keys).orderBy(*keys).collect()]
            assert ranks == list(range(4000))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_encodings_use_numeric_order_and_reject_unseen(spark):
    rows = [(100, 1, 1, "train"), (9, 2, 3, "train"), (20, 3, 5, "train"), (9, 3, 4, "val")]
    df = spark.createDataFrame(rows, "user_id long, book_id long, rating int, split string")
    ids = {r["user_id"]: r["user_idx"] for r in encoding.encode_ids(df).collect()}
    assert ids == {100: 2, 9: 0, 20: 1}
    train_only = df.where("split = 'train'")
    assert sorted((r["rating"], r["rating_idx"]) for r in encoding.encode_ratings(train_only).collect()) == \
        [(1, 0), (3, 1), (5, 2)]
    with pytest.raises(Exception):
        encoding.encode_ratings(df).collect()
    assert encoding.encode_ratings(df, unseen="drop").count() == 3


def test_ranking_metrics_reference_lists(spark):
    lists = [(1, [1, 6, 2, 7, 8, 3, 9, 10, 4, 5], [1, 2, 3, 4, 5]), (2, [4, 1, 5, 6, 2, 7, 3, 8, 9, 10], [1, 2, 3]),
             (3, [1, 2, 3, 4, 5], [])]
    recs = spark.createDataFrame([(u, p + 1, b) for u, ranked, _ in lists for p, b in enumerate(ranked)],
                                 "user_id long, pos int, book_id long")
    truth = spark.createDataFrame([(u, rel) for u, _, rel in lists], "user_id long, relevant array<long>")
    assert scoring.mean_average_precision(recs, truth, 10).first()["map"] == pytest.approx(0.355026, abs=1e-6)
    assert scoring.precision_at_k(recs, truth, 5).first()["precision"] == pytest.approx(0.266667, abs=1e-6)
    assert scoring.precision_at_k(recs, truth, 15).first()["precision"] == pytest.approx(0.177778, abs=1e-6)
    cut = recs.where("pos <= 2")
    assert scoring.mean_average_precision(cut, truth, 2).first()["map"] == pytest.approx(0.122222, abs=1e-6)


def test_auc_with_ties(spark):
    users = spark.createDataFrame([(1, [1.0])], "user_id long, features array<double>")
    items = spark.createDataFrame([(10, [3.0]), (11, [1.0]), (12, [2.0]), (13, [1.0])],
                                  "book_id long, features array<double>")
    positives = spark.createDataFrame([(1, 10), (1, 11)], "user_id long, book_id long")
    row = scoring.user_auc(users, items, positives).first()
    assert (row["auc"], row["n_pos"], row["n_neg"]) == (pytest.approx(0.625), 2, 2)


def test_top_k_edges_and_exclusion(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "user_id long, features array<double>")
    items = spark.createDataFrame([(b, [float(b % 3), 1.0]) for b in range(10)], "book_id long, features array<double>")
    recs = scoring.top_k(users, items, 50, book_rows=4, reader_rows=1)
    assert recs.where("user_id = 1").count() == 10
    order = [r["book_id"] for r in recs.where("user_id = 1").orderBy("pos").collect()]
    assert order == [2, 5, 8, 1, 4, 7, 0, 3, 6, 9]
    seen = spark.createDataFrame([(1, 2), (1, 5), (3, 1)], "user_id long, book_id long")
    unseen = scoring.top_k(users, items, 3, exclude=seen, book_rows=4)
    assert [r["book_id"] for r in unseen.where("user_id = 1").orderBy("pos").collect()] == [8, 1, 4]
    assert scoring.top_k(users.where("user_id = 99"), items, 3).count() == 0


def test_join_predictions_keeps_one_row_per_actual_row(spark):
    pred = spark.createDataFrame([(1, 10, 3.0)], "user_id long, book_id long, prediction double")
    actual = spark.createDataFrame([(1, 10, 4), (1, 10, 4), (1, 11, 2)], "user_id long, book_id long, rating int")
    assert scoring.join_predictions(pred, actual).count() == 2
    empty = scoring.rmse(scoring.join_predictions(pred, actual.where("book_id = 11"))).first()
    assert empty["rmse"] is None and empty["n_scored"] == 0


def test_readers_with_few_bytes_still_fill_all_tasks(spark):
    users = spark.range(300).select(F.col("id").alias("user_id"), F.array(F.lit(1.0)).alias("features"))
    grouped = users.groupBy("user_id").agg(F.first("features").alias("features"))
    dealt = scoring.dealt(grouped).select(F.spark_partition_id().alias("part")).distinct().count()
    assert dealt == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_auc_tells_nearly_equal_scores_apart(spark):
    users = spark.createDataFrame([(1, [1.0])], "user_id long, features array<double>")
    items = spark.createDataFrame([(1, [1.0]), (2, [1.0 + 1e-12])], "book_id long, features array<double>")
    assert scoring.user_auc(users, items, spark.createDataFrame([(1, 2)], "user_id long, book_id long")).first()["auc"] == 1.0


def test_best_books_are_not_ranked_anew_for_every_chunk(monkeypatch):
    rng, sorts, lexsort = np.random.default_rng(1), [], np.lexsort
    vectors, factors, ids = rng.normal(size=(7, 5)), rng.normal(size=(3200, 5)), np.arange(3200)
    monkeypatch.setattr(np, "lexsort", lambda keys: sorts.append(1) or lexsort(keys))
    chunks = ((ids[a:a + 16], factors[a:a + 16], np.zeros(16)) for a in range(0, 3200, 16))
    row, _, book, _ = scoring._best(vectors, chunks, 10, False, scoring.ReaderBooks(pa.nulls(7, pa.list_(pa.int64()))))
    assert book.reshape(7, 10).tolist() == np.argsort(-(vectors @ factors.T), axis=1)[:, :10].tolist()
    assert row.tolist() == np.repeat(np.arange(7), 10).tolist() and len(sorts) < 40
