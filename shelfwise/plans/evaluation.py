"""Encoding, scoring and ranking-metric jobs over the default split, taking (spark, base_dir).

The scoring jobs here use the fixed stand-in factors of ``standin_model`` so that their
results are exact and checkable; the model jobs in ``plans.models`` run the same
operators on trained factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import encoding, scoring, splits
from shelfwise.plans.reports import split_rows
from shelfwise.plans.sql_parts import STANDIN_CTES, WARM_CTES

TOP_K = 500


def _warm(spark, base_dir) -> DataFrame:
    return splits.warm_split(split_rows(spark, base_dir))


# ---------------------------------------------------------------- encodings

def encode_ids(spark, base_dir):
    coded = encoding.encode_ids(_warm(spark, base_dir))
    return coded.select("user_id", "book_id", "split", "user_idx", "book_idx")


ENCODE_IDS_SQL = WARM_CTES + """,
u AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx
  FROM (SELECT DISTINCT user_id FROM split_rows WHERE split = 'train')),
b AS (SELECT book_id, (row_number() OVER (ORDER BY book_id) - 1)::INTEGER AS book_idx FROM train_books)
SELECT w.user_id, w.book_id, w.split, u.user_idx, b.book_idx FROM warm w JOIN u USING (user_id) JOIN b USING (book_id)"""


def encode_ratings(spark, base_dir):
    coded = encoding.encode_ratings(_warm(spark, base_dir))
    return coded.select("user_id", "book_id", "split", "rating", "rating_idx")


ENCODE_RATINGS_SQL = WARM_CTES + """,
r AS (SELECT rating, (row_number() OVER (ORDER BY rating) - 1)::INTEGER AS rating_idx
  FROM (SELECT DISTINCT rating FROM split_rows WHERE split = 'train'))
SELECT w.user_id, w.book_id, w.split, w.rating, r.rating_idx FROM warm w JOIN r USING (rating)"""


def interaction_matrices(spark, base_dir):
    return encoding.interaction_matrices(_warm(spark, base_dir))


INTERACTION_MATRICES_SQL = WARM_CTES + """,
u AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx
  FROM (SELECT DISTINCT user_id FROM split_rows WHERE split = 'train')),
b AS (SELECT book_id, (row_number() OVER (ORDER BY book_id) - 1)::INTEGER AS book_idx FROM train_books),
r AS (SELECT rating, (row_number() OVER (ORDER BY rating) - 1)::INTEGER AS rating_idx
  FROM (SELECT DISTINCT rating FROM split_rows WHERE split = 'train'))
SELECT w.split, u.user_idx, b.book_idx, r.rating_idx, (SELECT count(*) FROM u) AS n_users,
  (SELECT count(*) FROM b) AS n_books FROM warm w JOIN u USING (user_id) JOIN b USING (book_id) JOIN r USING (rating)"""


# ---------------------------------------------------------------- rating prediction

def _standin(spark, base_dir):
    rows = split_rows(spark, base_dir)
    users, items = scoring.standin_model(rows.where(F.col("split") == "train"))
    return rows, users, items


def predict_ratings(spark, base_dir):
    rows, users, items = _standin(spark, base_dir)
    return scoring.predict_ratings(rows.where(F.col("split") == "val"), users, items)


_PAIR_SCORES = """,
val_pairs AS (SELECT DISTINCT user_id, book_id FROM split_rows WHERE split = 'val'),
pred AS (SELECT p.user_id, p.book_id, sum(uf.f * itf.f) AS prediction FROM val_pairs p
  JOIN user_f uf ON uf.user_id = p.user_id JOIN item_f itf ON itf.book_id = p.book_id AND itf.j = uf.j
  GROUP BY p.user_id, p.book_id)"""

PREDICT_RATINGS_SQL = STANDIN_CTES + _PAIR_SCORES + " SELECT * FROM pred"


def join_predictions(spark, base_dir):
    rows, users, items = _standin(spark, base_dir)
    val = rows.where(F.col("split") == "val")
    return scoring.join_predictions(scoring.predict_ratings(val, users, items), val)


JOIN_PREDICTIONS_SQL = STANDIN_CTES + _PAIR_SCORES + """
SELECT v.user_id, v.book_id, p.prediction, v.rating FROM split_rows v JOIN pred p USING (user_id, book_id)
WHERE v.split = 'val'"""


def rmse(spark, base_dir):
    return scoring.rmse(join_predictions(spark, base_dir))


RMSE_SQL = STANDIN_CTES + _PAIR_SCORES + """
SELECT sqrt(avg((p.prediction - v.rating) * (p.prediction - v.rating))) AS rmse, count(*) AS n_scored
FROM split_rows v JOIN pred p USING (user_id, book_id) WHERE v.split = 'val'"""


# ---------------------------------------------------------------- top-k and ranking metrics

def _val_users(rows, users):
    return users.join(rows.where(F.col("split") == "val").select("user_id").distinct(), "user_id", "left_semi")


def recommend_top_k(spark, base_dir, k: int = TOP_K):
    rows, users, items = _standin(spark, base_dir)
    return scoring.top_k(_val_users(rows, users), items, k)


def _all_scores(user_filter: str) -> str:
    return f""",
scores AS (SELECT uf.user_id, itf.book_id, sum(uf.f * itf.f) AS score
  FROM user_f uf JOIN item_f itf ON itf.j = uf.j
  WHERE uf.user_id IN ({user_filter}) GROUP BY uf.user_id, itf.book_id)"""


_VAL_USERS = "SELECT user_id FROM split_rows WHERE split = 'val'"

RECOMMEND_TOP_K_SQL = STANDIN_CTES + _all_scores(_VAL_USERS) + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS pos FROM scores)
SELECT user_id, pos::INTEGER AS pos, book_id, score FROM ranked WHERE pos <= 500"""


def recommend_unseen_top_k(spark, base_dir, k: int = TOP_K):
    rows, users, items = _standin(spark, base_dir)
    seen = rows.where(F.col("split") == "train").select("user_id", "book_id")
    return scoring.top_k(_val_users(rows, users), items, k, exclude=seen)


RECOMMEND_UNSEEN_TOP_K_SQL = STANDIN_CTES + _all_scores(_VAL_USERS) + """,
unseen AS (SELECT * FROM scores s WHERE NOT EXISTS (SELECT 1 FROM split_rows t
  WHERE t.split = 'train' AND t.user_id = s.user_id AND t.book_id = s.book_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS pos FROM unseen)
SELECT user_id, pos::INTEGER AS pos, book_id, score FROM ranked WHERE pos <= 500"""


def _recs_and_truth(spark, base_dir, k):
    rows, users, items = _standin(spark, base_dir)
    recs = scoring.top_k(_val_users(rows, users), items, k)
    return recs, splits.ground_truth(rows, "val")


def mean_average_precision(spark, base_dir, k: int = TOP_K):
    recs, truth = _recs_and_truth(spark, base_dir, k)
    return scoring.mean_average_precision(recs, truth, k)


_RANKING = RECOMMEND_TOP_K_SQL.replace(
    "SELECT user_id, pos::INTEGER AS pos, book_id, score FROM ranked WHERE pos <= 500",
    "") + """,
recs AS (SELECT user_id, pos, book_id FROM ranked WHERE pos <= 500),
truth AS (SELECT DISTINCT user_id, book_id FROM split_rows WHERE split = 'val'),
rsize AS (SELECT user_id, count(*) AS r FROM truth GROUP BY user_id),
hits AS (SELECT r.user_id, r.pos, row_number() OVER (PARTITION BY r.user_id ORDER BY r.pos) AS nth
  FROM recs r JOIN truth t USING (user_id, book_id)),
per_user AS (SELECT s.user_id, coalesce(sum(h.nth / h.pos), 0) / s.r AS ap,
  count(h.pos) FILTER (WHERE h.pos <= 500) / 500.0 AS prec FROM rsize s LEFT JOIN hits h USING (user_id)
  GROUP BY s.user_id, s.r)"""

MEAN_AVERAGE_PRECISION_SQL = _RANKING + " SELECT avg(ap) AS map, count(*) AS n_users FROM per_user"


def precision_at_k(spark, base_dir, k: int = TOP_K):
    recs, truth = _recs_and_truth(spark, base_dir, k)
    return scoring.precision_at_k(recs, truth, k)


PRECISION_AT_K_SQL = _RANKING + " SELECT avg(prec) AS precision, 500 AS k, count(*) AS n_users FROM per_user"


def user_precision_at_k(spark, base_dir, k: int = 10):
    rows, users, items = _standin(spark, base_dir)
    test = splits.drop_cold_items(rows).where(F.col("split") == "test")
    test_users = users.join(test.select("user_id").distinct(), "user_id", "left_semi")
    recs = scoring.top_k(test_users, items, k)
    truth = test.groupBy("user_id").agg(F.collect_set("book_id").alias("relevant"))
    return scoring.ranking_metrics(recs, truth, k).select("user_id", "precision")


USER_PRECISION_AT_K_SQL = STANDIN_CTES + _all_scores(
    "SELECT user_id FROM warm WHERE split = 'test'") + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS pos FROM scores),
truth AS (SELECT DISTINCT user_id, book_id FROM warm WHERE split = 'test')
SELECT t.user_id, count(r.book_id) / 10.0 AS precision FROM (SELECT DISTINCT user_id FROM truth) t
LEFT JOIN (SELECT r.* FROM ranked r JOIN truth USING (user_id, book_id) WHERE r.pos <= 10) r USING (user_id)
GROUP BY t.user_id"""


# ---------------------------------------------------------------- AUC

def _user_auc(rows, users, items, split):
    positives = splits.warm_split(rows).where(F.col("split") == split).select("user_id", "book_id")
    return scoring.user_auc(users, items, positives)


def user_auc(spark, base_dir, split: str = "val"):
    rows, users, items = _standin(spark, base_dir)
    return _user_auc(rows, users, items, split)


def _auc_sql(split: str) -> str:
    return STANDIN_CTES + _all_scores(f"SELECT user_id FROM warm WHERE split = '{split}'") + f""",
pos AS (SELECT DISTINCT user_id, book_id FROM warm WHERE split = '{split}'),
ranks AS (SELECT user_id, book_id, score, rank() OVER (PARTITION BY user_id ORDER BY score) AS rk,
  count(*) OVER (PARTITION BY user_id, score) AS ties FROM scores),
agg AS (SELECT r.user_id, count(*) AS p, sum(r.rk + (r.ties - 1) / 2.0) AS s
  FROM ranks r JOIN pos USING (user_id, book_id) GROUP BY r.user_id),
n AS (SELECT count(*) AS n FROM train_books)
SELECT user_id, CASE WHEN p > 0 AND n.n - p > 0 THEN (s - p * (p + 1) / 2.0) / (p * (n.n - p)) END AS auc,
  p AS n_pos, n.n - p AS n_neg FROM agg, n"""


USER_AUC_SQL = _auc_sql("val")


def mean_auc_by_split(spark, base_dir):
    rows, users, items = _standin(spark, base_dir)
    positives = splits.warm_split(rows).select("user_id", "book_id", "split")
    per_user = scoring.user_auc(users, items, positives, group_col="split").where(F.col("auc").isNotNull())
    stats = per_user.groupBy("split").agg(F.avg("auc").alias("mean_auc"), F.count(F.lit(1)).alias("n_users"))
    names = spark.createDataFrame([(s,) for s in splits.SPLITS], "split string")
    return names.join(stats, "split", "left").select(
        "split", "mean_auc", F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"))


MEAN_AUC_BY_SPLIT_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS split, avg(auc) AS mean_auc, count(auc) AS n_users FROM ({_auc_sql(s)})"
    for s in ("train", "val", "test"))
