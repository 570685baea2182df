"""Model jobs: ALS rating model, WARP ranking model, item neighbours and item maps.

The rating-model jobs take the written split (train, val, test locations), as a team
would run them after the split job; the ``(spark, base_dir)`` entry points write the
split first into a fresh folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models.als import als_fit as fit_als
from shelfwise.models.als import code_ratings, factor_table
from shelfwise.models.tsne import tsne as run_tsne
from shelfwise.models.warp import warp_fit as fit_warp
from shelfwise.operators import encoding, item_map, neighbors, scoring, splits
from shelfwise.operators.fold_in import fold_in
from shelfwise.plans import ingest, reports
from shelfwise.plans.ingest import _LATEST, latest_item_factors
from shelfwise.plans.split_job import write_splits
from shelfwise.session import ensure_runtime_conf, new_work_path
from shelfwise.sources.factor_lines import factor_line
from shelfwise.sources.storage import write_parquet_atomic, write_text_atomic
from shelfwise.sources.tables import SPLIT_ROWS, read_table

ALS_PARAMS = dict(rank=20, max_iter=15, reg_param=0.01, seed=1)
TOP_K = 500


def written_split(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Run the split job into a fresh folder and return its three locations."""
    ensure_runtime_conf(spark)
    return write_splits(spark, base_dir, new_work_path(spark, "split"))


def read_split(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPLIT_ROWS).parquet(path)


# ---------------------------------------------------------------- ALS

def evaluate_als(spark: SparkSession, train_path: str, val_path: str, test_path: str | None = None,
                 split: str = "val", k: int = TOP_K, **params) -> DataFrame:
    """Fit ALS on train; report RMSE, scored pairs, MAP and precision@k on ``split``.

    RMSE covers evaluated rows whose reader and book have factors; the k-best lists rank
    every training book (seen ones included, ties by lower book id) and the relevant set
    is the reader's books in the evaluated split.
    """
    train = read_split(spark, train_path)
    target = read_split(spark, {"val": val_path, "test": test_path}[split])
    users, books = fit_als(train, **{**ALS_PARAMS, **params})
    joined = scoring.join_predictions(scoring.predict_ratings(target, users, books), target)
    error = scoring.rmse(joined)
    eval_users = users.join(target.select("user_id").distinct(), "user_id", "left_semi")
    recs = scoring.top_k(eval_users, books, k)
    truth = target.groupBy("user_id").agg(F.sort_array(F.collect_set("book_id")).alias("relevant"))
    ranking = scoring.ranking_metrics(recs, truth, k).agg(
        F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision"))
    # Both sides are single-row aggregates.
    row = error.join(ranking)
    return row.select(F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").cast("double").alias("value")),
        F.struct(F.lit("scored_pairs").alias("metric"), F.col("n_scored").cast("double").alias("value")),
        F.struct(F.lit("map").alias("metric"), F.col("map").cast("double").alias("value")),
        F.struct(F.lit(f"precision_at_{k}").alias("metric"), F.col("precision").cast("double").alias("value")),
    )).alias("m")).select("m.metric", "m.value")


def als_evaluate(spark, base_dir):
    paths = written_split(spark, base_dir)
    return evaluate_als(spark, paths["train"], paths["val"], paths["test"])


def als_fit(spark, base_dir):
    paths = written_split(spark, base_dir)
    users, books = fit_als(read_split(spark, paths["train"]), **ALS_PARAMS)
    return factor_table(users, books)


def recommend_all(spark: SparkSession, train_path: str, val_path: str, test_path: str, out_path: str,
                  k: int = TOP_K, **params) -> DataFrame:
    """Write the k best training books for every val and test reader."""
    train = read_split(spark, train_path)
    evaluated = read_split(spark, val_path).select("user_id").unionByName(
        read_split(spark, test_path).select("user_id")).distinct()
    users, books = fit_als(train, **{**ALS_PARAMS, **params})
    recs = scoring.top_k(users.join(evaluated, "user_id", "left_semi"), books, k)
    table = recs.select("user_id", "pos", "book_id", F.col("score").cast("float").alias("score"))
    write_parquet_atomic(table, out_path)
    return spark.read.parquet(out_path)


def als_recommend_all(spark, base_dir):
    paths = written_split(spark, base_dir)
    return recommend_all(spark, paths["train"], paths["val"], paths["test"],
                         new_work_path(spark, "als_recommendations"))


def fold_in_recommend(spark, base_dir, k: int = 10):
    """The k best unshelved books of every reader with a rated book, from exported book factors alone."""
    factors = latest_item_factors(spark, base_dir)
    state = reports.current_shelf_state(spark, base_dir)
    readers = fold_in(reports.engaged_rows(spark, base_dir), factors)
    return scoring.top_k(readers, factors, k, exclude=state.select("user_id", "book_id"), decimals=6)


def tune_als(spark: SparkSession, train_path: str, val_path: str, test_path: str, ranks: tuple[int, ...] = (10, 20),
             reg_params: tuple[float, ...] = (0.01, 0.1), **params) -> DataFrame:
    """Validation RMSE of the rating model for each rank and regulariser, and the test RMSE of the best one.

    Output: rank, reg_param, rmse_val, scored_pairs, chosen, rmse_test (null for all others).
    """
    train, val, test = [read_split(spark, path) for path in (train_path, val_path, test_path)]

    def error(model: tuple[DataFrame, DataFrame], rows: DataFrame):
        return scoring.rmse(scoring.join_predictions(scoring.predict_ratings(rows, *model), rows)).first()

    ratings, tried = code_ratings(train), []
    for rank in sorted(ranks):
        for reg_param in sorted(reg_params):
            model = fit_als(ratings, **{**ALS_PARAMS, **params, "rank": rank, "reg_param": reg_param})
            tried.append((rank, reg_param, error(model, val), model))
    scored = [t for t in tried if t[2].rmse is not None]
    best = min(scored, key=lambda t: (t[2].rmse, t[0], t[1]), default=None)
    rows = [(rank, reg_param, found.rmse, found.n_scored, best is not None and model is best[3],
             error(model, test).rmse if best is not None and model is best[3] else None)
            for rank, reg_param, found, model in tried]
    return spark.createDataFrame(rows, "rank int, reg_param double, rmse_val double, scored_pairs long, chosen boolean, rmse_test double")


def als_tune(spark, base_dir):
    """Rank and regulariser chosen on a split of every active reader."""
    ensure_runtime_conf(spark)
    paths = write_splits(spark, base_dir, new_work_path(spark, "split"), fraction=1.0)
    return tune_als(spark, paths["train"], paths["val"], paths["test"])


def served_vs_model_overlap(spark, base_dir):
    """Share of each logged list that the rating model, fitted on all active readers, would still recommend."""
    users, books = fit_als(reports.active_user_rows(spark, base_dir), **ALS_PARAMS)
    served = read_table(spark, base_dir, "served_recs").select("run_id", "user_id", "book_id").distinct()
    lists = served.groupBy("run_id", "user_id").agg(F.count("*").alias("n_served")).checkpoint(eager=True)
    longest = lists.agg(F.max("n_served")).first()[0] or 1
    best = scoring.top_k(users.join(lists.select("user_id").distinct(), "user_id", "left_semi"), books, longest)
    shared = (served.join(lists, ["run_id", "user_id"]).join(best, ["user_id", "book_id"])
              .where(F.col("pos") <= F.col("n_served")).groupBy("run_id", "user_id").agg(F.count("*").alias("hits")))
    n_shared = F.when(F.col("known"), F.coalesce("hits", F.lit(0)))
    return (lists.join(users.select("user_id", F.lit(True).alias("known")), "user_id", "left").join(shared, ["run_id", "user_id"], "left")
            .select("run_id", "user_id", "n_served", n_shared.alias("n_shared"), (n_shared / F.col("n_served")).alias("overlap")))


def export_factors(spark: SparkSession, train_path: str, out_path: str, **params) -> DataFrame:
    """Write the model's book factors as text lines ``[book_id, [f0, ...]]``."""
    _, books = fit_als(read_split(spark, train_path), **{**ALS_PARAMS, **params})
    lines = books.select("book_id", factor_line(F.col("book_id"), F.col("features")).alias("line"))
    write_text_atomic(lines.select("line"), out_path)
    return lines


def export_item_factors(spark, base_dir):
    paths = written_split(spark, base_dir)
    return export_factors(spark, paths["train"], new_work_path(spark, "item_factors"))


# ---------------------------------------------------------------- item neighbours

def item_neighbors_exact(spark, base_dir):
    return neighbors.item_neighbors_exact(latest_item_factors(spark, base_dir))


def item_neighbors_approx(spark, base_dir):
    return neighbors.item_neighbors_approx(latest_item_factors(spark, base_dir))


ITEM_NEIGHBORS_EXACT_SQL = _LATEST + """,
vn AS (SELECT book_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n FROM latest),
nz AS (SELECT * FROM vn WHERE n > 0),
pairs AS (SELECT a.book_id, b.book_id AS neighbor_id,
  list_sum(list_transform(range(len(a.features)), lambda j: a.features[j + 1] * b.features[j + 1])) / (a.n * b.n) AS cosine
  FROM nz a, nz b WHERE a.book_id <> b.book_id),
ranked_pairs AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY cosine DESC, neighbor_id) AS rank FROM pairs)
SELECT book_id, rank::INTEGER AS rank, neighbor_id, cosine FROM ranked_pairs WHERE rank <= 10"""


def top_books_for_validation_readers(spark: SparkSession, base_dir: str, k: int = 10,
                                     fraction: float = 1.0) -> DataFrame:
    """The k best books for each validation reader under the ALS rating model.

    Splits every active reader (``fraction`` 1.0 by default, so small tables still have
    validation readers), fits ALS on train and ranks the whole training catalogue.
    Output: user_id, pos, book_id, score.
    """
    ensure_runtime_conf(spark)
    out = new_work_path(spark, "split")
    paths = write_splits(spark, base_dir, out, fraction=fraction)
    train, val = read_split(spark, paths["train"]), read_split(spark, paths["val"])
    users, books = fit_als(train, **ALS_PARAMS)
    readers = users.join(val.select("user_id").distinct(), "user_id", "left_semi")
    return scoring.top_k(readers, books, k)


# ---------------------------------------------------------------- WARP

WARP_PARAMS = dict(components=20, learning_rate=0.01, epochs=15, seed=1)


def fit_warp_on_split(split_rows: DataFrame, **params):
    """Encode the warm split, fit WARP on its train matrix; return (matrices, readers, books)."""
    matrices = encoding.interaction_matrices(splits.warm_split(split_rows)).checkpoint(eager=True)
    n_books = matrices.select("n_books").first()["n_books"]
    train = matrices.where(F.col("split") == "train")
    users, books = fit_warp(train, n_books, **{**WARP_PARAMS, **params})
    return matrices, users, books


def warp_fit(spark, base_dir):
    _, users, books = fit_warp_on_split(reports.split_rows(spark, base_dir))
    return (users.select(F.lit("user").alias("side"), F.col("user_idx").alias("idx"), "features",
                         F.lit(None).cast("float").alias("bias"))
            .unionByName(books.select(F.lit("book").alias("side"), F.col("book_idx").alias("idx"), "features",
                                      "bias")))


def warp_by_id(split_rows: DataFrame, **params) -> tuple[DataFrame, DataFrame]:
    """WARP factors of readers (user_id, features) and books (book_id, features, bias) under their own ids."""
    _, users, books = fit_warp_on_split(split_rows, **params)
    train = split_rows.where(F.col("split") == "train")
    return (users.join(encoding.fit_index(train, "user_id", "user_idx"), "user_idx").select("user_id", "features"),
            books.join(encoding.fit_index(train, "book_id", "book_idx"), "book_idx").select("book_id", "features", "bias"))


def warp_recommend_all(spark, base_dir, k: int = TOP_K):
    """Write the k best training books under WARP for every val and test reader, as ``als_recommend_all`` does."""
    rows = reports.split_rows(spark, base_dir)
    users, books = warp_by_id(rows)
    evaluated = rows.where(F.col("split") != "train").select("user_id").distinct()
    out = new_work_path(spark, "warp_recommendations")
    best = scoring.top_k(users.join(evaluated, "user_id", "left_semi"), books, k)
    write_parquet_atomic(best.withColumn("score", F.col("score").cast("float")), out)
    return spark.read.parquet(out)


def popularity_model(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factors whose score is a book's number of training readers, the same for everyone."""
    readers = train.select("user_id").distinct().withColumn("features", F.array(F.lit(1.0)))
    return readers, train.groupBy("book_id").agg(F.array(F.count_distinct("user_id").cast("double")).alias("features"))


def compare_models(spark: SparkSession, train_path: str, val_path: str, test_path: str) -> DataFrame:
    """How well the rating model, WARP and popularity rank test readers' held-out books: (model, metric, value, n_users).

    All are fitted on the same train rows and rank all training books. ``auc`` is the mean over
    readers of ``scoring.user_auc``, ``precision_at_10`` that of hits among the first ten by ten,
    ``map`` that of the average precision of the first 500. Test books that no training reader
    has are left out, and readers with only such books. Without readers, values are null.
    """
    train, val, test = [read_split(spark, path).withColumn("split", F.lit(name))
                        for path, name in zip((train_path, val_path, test_path), splits.SPLITS)]
    rows = train.unionByName(val).unionByName(test)
    relevant = splits.warm_split(rows).where("split = 'test'").select("user_id", "book_id").distinct().checkpoint(eager=True)
    truth = relevant.groupBy("user_id").agg(F.collect_set("book_id").alias("relevant"))
    metrics, schema = ("auc", "precision_at_10", "map"), "model string, metric string, value double, n_users long"
    fits = {"als": lambda: fit_als(train, **ALS_PARAMS), "warp": lambda: warp_by_id(rows), "popularity": lambda: popularity_model(train)}
    if relevant.isEmpty():
        return spark.createDataFrame([(model, metric, None, 0) for model in fits for metric in metrics], schema)
    found = []
    for model, fit in fits.items():
        users, books = fit()
        readers = users.join(truth.select("user_id"), "user_id", "left_semi")
        auc = scoring.user_auc(readers, books, relevant).agg(F.avg("auc").alias("value"), F.count("auc").alias("n")).first()
        lists = scoring.ranking_metrics(scoring.top_k(readers, books, TOP_K), truth, 10).agg(
            F.avg("precision").alias("precision"), F.avg("ap").alias("ap"), F.count("*").alias("n")).first()
        found += [(model, "auc", auc.value, auc.n), (model, "precision_at_10", lists.precision, lists.n), (model, "map", lists.ap, lists.n)]
    return spark.createDataFrame(found, schema)


def evaluate_warp(matrices: DataFrame, users: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Mean per-reader AUC on train, val and test, and test precision@k, as (metric, value).

    All four rows are always there; a split without readers has a null value.
    """
    readers = users.select(F.col("user_idx").cast("long").alias("user_id"), "features")
    items = books.select(F.col("book_idx").cast("long").alias("book_id"), "features", "bias")
    coords = matrices.select(F.col("user_idx").cast("long").alias("user_id"),
                             F.col("book_idx").cast("long").alias("book_id"), "split")
    auc = (scoring.user_auc(readers, items, coords, group_col="split").groupBy("split").agg(F.avg("auc").alias("value"))
           .select(F.concat(F.lit("auc_"), F.col("split")).alias("metric"), "value"))
    test = coords.where(F.col("split") == "test")
    recs = scoring.top_k(readers.join(test.select("user_id").distinct(), "user_id", "left_semi"), items, k)
    truth = test.groupBy("user_id").agg(F.collect_set("book_id").alias("relevant"))
    precision = (scoring.ranking_metrics(recs, truth, k).agg(F.avg("precision").alias("value"))
                 .select(F.lit(f"precision_at_{k}").alias("metric"), "value"))
    names = [f"auc_{split}" for split in splits.SPLITS] + [f"precision_at_{k}"]
    wanted = matrices.sparkSession.createDataFrame([(name,) for name in names], "metric string")
    return wanted.join(auc.unionByName(precision), "metric", "left").select("metric", F.col("value").cast("double"))


def evaluate_warp_outputs(spark: SparkSession, train_path: str, val_path: str, test_path: str, **params) -> DataFrame:
    """Fit WARP on a written split and evaluate it: (metric, value)."""
    paths = zip(splits.SPLITS, (train_path, val_path, test_path))
    train, val, test = [read_split(spark, path).withColumn("split", F.lit(name)) for name, path in paths]
    return evaluate_warp(*fit_warp_on_split(train.unionByName(val).unionByName(test), **params))


def warp_evaluate(spark, base_dir):
    matrices, users, books = fit_warp_on_split(reports.split_rows(spark, base_dir))
    return evaluate_warp(matrices, users, books)


# ---------------------------------------------------------------- item maps

TSNE_PARAMS = dict(learning_rate=50.0, iterations=300)


def tsne_project(spark, base_dir, **params):
    """2-D t-SNE layout of every book's latest exported factors: book_id, x, y."""
    points = latest_item_factors(spark, base_dir).select(F.col("book_id").alias("id"), "features")
    layout = run_tsne(points, **{**TSNE_PARAMS, **params})
    return layout.select(F.col("id").alias("book_id"), "x", "y")


def item_factor_map(spark, base_dir, n: int = ingest.SAMPLE_DRAWS, seed: int = ingest.SAMPLE_SEED, **params):
    """Plot-ready map: n keyed draws of item factors, laid out by t-SNE, tagged with genres.

    Output: draw, book_id, x, y, genre (one row per genre of the drawn book; null when
    the book has none).
    """
    draws = ingest.sample_item_factors(spark, base_dir, n, seed).checkpoint(eager=True)
    layout = run_tsne(draws.select(F.col("draw").alias("id"), "features"), **{**TSNE_PARAMS, **params})
    tagged = item_map.label_item_genres(draws, ingest._membership(spark, base_dir))
    return tagged.join(layout.withColumnRenamed("id", "draw"), "draw").select("draw", "book_id", "x", "y", "genre")
