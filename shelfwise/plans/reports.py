"""Table-level jobs over the shelving tables, each taking (spark, base_dir).

``base_dir`` holds one Parquet folder per table (``shelf_events.parquet`` and so on).
Each job returns a DataFrame; jobs whose purpose includes writing take an output path in
their lower-level function and write through ``sources.storage``.
Constants ending in ``_SQL`` are DuckDB reference queries over views named after the
tables, used by the tests to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalogue as cat
from shelfwise.operators import quality
from shelfwise.operators import served as served_ops
from shelfwise.operators import splits
from shelfwise.operators.baselines import popularity_top_k as popularity_top_k_op
from shelfwise.operators.shelf_state import current_shelf_state as current_state_op
from shelfwise.operators.shelf_state import engaged_rows as engaged_op
from shelfwise.operators.co_reading import books_read_together as read_together_op
from shelfwise.operators.shelf_state import shelf_history as history_op
from shelfwise.operators.shelf_state import shelf_state_as_of as as_of_op
from shelfwise.plans.sql_parts import (ENGAGED_ONLY, SPLIT_CTES, STATE_ONLY, WARM_CTES, q, u, with_ctes,
                                       CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED, COHORTS, HOLDOUT)
from shelfwise.sources.tables import read_table
from shelfwise.session import ensure_runtime_conf, new_work_path, shared_dir
from shelfwise.sources.storage import write_parquet_atomic

DEFAULT_AS_OF = "2015-01-01 00:00:00"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_runtime_conf(spark)
    return read_table(spark, base_dir, "shelf_events")


def _state(spark, base_dir):
    return current_state_op(_events(spark, base_dir))


def _engaged(spark, base_dir):
    return engaged_op(_state(spark, base_dir))


def split_rows(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """The default split as one labelled table (user_id, book_id, rating, split).

    The split is the stage boundary of the workflow, so it is checkpointed to the shared
    folder: downstream jobs start from the materialised table instead of re-running (and
    re-planning) the event reduction in every branch, and survive executor loss.
    """
    shared_dir(spark)
    return splits.labelled_split(_events(spark, base_dir), fraction=fraction, seed=seed).checkpoint(eager=True)


# ---------------------------------------------------------------- shelf state

def current_shelf_state(spark, base_dir):
    return _state(spark, base_dir)


CURRENT_SHELF_STATE_SQL = STATE_ONLY + " SELECT * FROM current_state"


def engaged_rows(spark, base_dir):
    return _engaged(spark, base_dir)


ENGAGED_ROWS_SQL = ENGAGED_ONLY + " SELECT * FROM engaged"


def shelf_state_as_of(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return as_of_op(_events(spark, base_dir), as_of)


SHELF_STATE_AS_OF_SQL = STATE_ONLY.replace(
    "FROM shelf_events WHERE", f"FROM shelf_events WHERE updated_at <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' "
    f"AND ingested_at <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' AND") + " SELECT * FROM current_state"


def shelf_history(spark, base_dir):
    return history_op(_events(spark, base_dir))


SHELF_HISTORY_SQL = """WITH moments AS (
  SELECT * FROM shelf_events WHERE user_id IS NOT NULL AND book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, book_id, updated_at ORDER BY ingested_at DESC,
    rating DESC NULLS LAST, is_read DESC NULLS LAST, is_reviewed DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM moments WINDOW w AS (PARTITION BY user_id, book_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR lag(is_read) OVER w IS DISTINCT FROM is_read
    OR lag(rating) OVER w IS DISTINCT FROM rating OR lag(is_reviewed) OVER w IS DISTINCT FROM is_reviewed)
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY user_id, book_id ORDER BY updated_at) AS valid_to FROM starts"""


def books_read_together(spark, base_dir):
    return read_together_op(_engaged(spark, base_dir))


BOOKS_READ_TOGETHER_SQL = ENGAGED_ONLY + """,
n AS (SELECT book_id, count(*) AS n FROM engaged GROUP BY book_id),
common AS (SELECT a.book_id, b.book_id AS other_id, count(*) AS n_common
  FROM engaged a JOIN engaged b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT c.*, n_common / (x.n + y.n - n_common) AS jaccard
  FROM common c JOIN n x ON x.book_id = c.book_id JOIN n y ON y.book_id = c.other_id)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY jaccard DESC, other_id)::INTEGER AS rank,
  other_id, n_common, jaccard FROM scored QUALIFY rank <= 10"""


def user_activity(spark, base_dir):
    return splits.user_activity(_engaged(spark, base_dir))


USER_ACTIVITY_SQL = ENGAGED_ONLY + """
SELECT user_id, count(*) AS n_engaged FROM engaged GROUP BY user_id HAVING count(*) > 10"""


def active_user_rows(spark, base_dir):
    return splits.active_user_rows(_engaged(spark, base_dir))


ACTIVE_USER_ROWS_SQL = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE) + " SELECT * FROM active"


def sample_users(spark, base_dir):
    return splits.sample_users(splits.active_user_rows(_engaged(spark, base_dir)))


SAMPLE_USERS_SQL = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED) + " SELECT * FROM sampled"


def user_cohorts(spark, base_dir):
    return splits.user_cohorts(sample_users(spark, base_dir))


USER_COHORTS_SQL = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED, COHORTS) + " SELECT * FROM cohorts"


def holdout_per_user(spark, base_dir):
    sampled = sample_users(spark, base_dir)
    return splits.holdout_per_user(sampled, splits.user_cohorts(sampled))


HOLDOUT_PER_USER_SQL = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED, COHORTS, HOLDOUT) + """
SELECT user_id, book_id, rating, pct,
  CASE WHEN cohort = 'train' OR pct < 0.5 THEN 'train' ELSE cohort END AS split FROM holdout"""

DATA_SPLIT_SQL = SPLIT_CTES + " SELECT user_id, book_id, rating, split FROM split_rows"


def holdout_by_time(spark, base_dir):
    return splits.labelled_split(_events(spark, base_dir), order_cols=("updated_at", "book_id"))


HOLDOUT_BY_TIME_SQL = with_ctes(
    CURRENT_STATE,
    """engaged AS (SELECT user_id, book_id, rating, updated_at FROM current_state
      WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0)""",
    """active AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM engaged) WHERE n > 10)""",
    SAMPLED.replace("SELECT * FROM active", "SELECT * FROM active"),
    COHORTS,
    """holdout AS (SELECT s.user_id, s.book_id, s.rating, c.cohort,
      percent_rank() OVER (PARTITION BY s.user_id ORDER BY s.updated_at, s.book_id) AS pct
      FROM sampled s JOIN cohorts c USING (user_id))""") + """
SELECT user_id, book_id, rating, CASE WHEN cohort = 'train' OR pct < 0.5 THEN 'train' ELSE cohort END AS split
FROM holdout"""


def ground_truth(spark, base_dir, split: str = "val"):
    return splits.ground_truth(split_rows(spark, base_dir), split)


GROUND_TRUTH_SQL = SPLIT_CTES + """
SELECT user_id, list_sort(list(DISTINCT book_id)) AS relevant FROM split_rows WHERE split = 'val' GROUP BY user_id"""


def drop_cold_items(spark, base_dir):
    return splits.drop_cold_items(split_rows(spark, base_dir))


DROP_COLD_ITEMS_SQL = WARM_CTES + " SELECT user_id, book_id, rating, split FROM warm WHERE split <> 'train'"


def split_summary(spark, base_dir):
    return splits.split_summary(split_rows(spark, base_dir))


SPLIT_SUMMARY_SQL = WARM_CTES + """,
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) t(split)),
stats AS (SELECT s.split, count(*) AS n_rows, count(DISTINCT s.user_id) AS n_users,
  count(DISTINCT s.book_id) AS n_books, count(*) FILTER (WHERE t.book_id IS NULL) AS n_cold_rows
  FROM split_rows s LEFT JOIN train_books t ON s.book_id = t.book_id GROUP BY s.split)
SELECT n.split, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_users, 0)::BIGINT AS n_users,
  coalesce(n_books, 0)::BIGINT AS n_books, coalesce(n_cold_rows, 0)::BIGINT AS n_cold_rows
FROM names n LEFT JOIN stats s USING (split)"""


def training_catalogue(spark, base_dir):
    return splits.training_catalogue(split_rows(spark, base_dir))


TRAINING_CATALOGUE_SQL = WARM_CTES + " SELECT book_id FROM train_books"


def matrix_shape(spark, base_dir):
    return splits.matrix_shape(split_rows(spark, base_dir))


MATRIX_SHAPE_SQL = SPLIT_CTES + """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books FROM split_rows WHERE split = 'train'"""


def global_mean_baseline(spark, base_dir):
    return splits.global_mean_baseline(split_rows(spark, base_dir))


GLOBAL_MEAN_BASELINE_SQL = SPLIT_CTES + """,
m AS (SELECT avg(rating) AS mean FROM split_rows WHERE split = 'train')
SELECT 'val' AS split, m.mean, sqrt(avg((m.mean - v.rating) * (m.mean - v.rating))) AS rmse, count(*) AS n_scored
FROM split_rows v, m WHERE v.split = 'val' GROUP BY m.mean"""


def popularity_top_k(spark, base_dir, k: int = 10):
    return popularity_top_k_op(split_rows(spark, base_dir), k)


POPULARITY_TOP_K_SQL = SPLIT_CTES + """,
pop AS (SELECT book_id, count(DISTINCT user_id) AS popularity FROM split_rows WHERE split = 'train' GROUP BY book_id),
evaluated AS (SELECT DISTINCT user_id FROM split_rows WHERE split IN ('val', 'test')),
cand AS (SELECT e.user_id, p.book_id, p.popularity FROM evaluated e CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM split_rows s WHERE s.split = 'train' AND s.user_id = e.user_id AND s.book_id = p.book_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, book_id) AS pos FROM cand)
SELECT user_id, pos::INTEGER AS pos, book_id, popularity FROM ranked WHERE pos <= 10"""


def split_summary_by_time(spark, base_dir):
    """``split_summary`` where readers' latest books are held out, not those with high ids."""
    shared_dir(spark)
    return splits.split_summary(holdout_by_time(spark, base_dir).checkpoint(eager=True))


SPLIT_SUMMARY_BY_TIME_SQL = "WITH split_rows AS (" + HOLDOUT_BY_TIME_SQL + """),
names(split) AS (VALUES ('train'), ('val'), ('test')),
books AS (SELECT DISTINCT book_id FROM split_rows WHERE split = 'train')
SELECT n.split, count(s.user_id) AS n_rows, count(DISTINCT s.user_id) AS n_users, count(DISTINCT s.book_id) AS n_books,
  count(s.user_id) FILTER (s.book_id NOT IN (SELECT book_id FROM books)) AS n_cold_rows
FROM names n LEFT JOIN split_rows s USING (split) GROUP BY n.split"""


# ---------------------------------------------------------------- data quality

def check_shelf_events(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Flag every event, write clean and quarantined rows apart, return all flagged rows."""
    flagged = quality.shelf_event_checks(_events(spark, base_dir), read_table(spark, base_dir, "books"))
    flagged = flagged.checkpoint(eager=True)
    columns = [c for c in flagged.columns if c != "quarantine"]
    write_parquet_atomic(flagged.where(~F.col("quarantine")).select(*columns), f"{out_dir}/clean")
    write_parquet_atomic(flagged.where(F.col("quarantine")).select(*columns), f"{out_dir}/quarantine")
    return flagged


def shelf_event_checks(spark, base_dir):
    return check_shelf_events(spark, base_dir, new_work_path(spark, "shelf_event_checks"))


SHELF_EVENT_CHECKS_SQL = """
WITH b AS (SELECT DISTINCT book_id FROM books WHERE book_id IS NOT NULL), f AS (
SELECT e.*, (e.user_id IS NULL OR e.book_id IS NULL) AS null_key,
  (e.is_read IS NULL OR e.rating IS NULL OR e.is_reviewed IS NULL) AS null_value,
  (coalesce(e.is_read NOT IN (0, 1), false) OR coalesce(e.is_reviewed NOT IN (0, 1), false)) AS bad_flag,
  coalesce(e.rating < 0 OR e.rating > 5, false) AS bad_rating,
  (e.book_id IS NOT NULL AND b.book_id IS NULL) AS unknown_book,
  coalesce(epoch_us(e.ingested_at) - epoch_us(e.updated_at) > 86400000000, false) AS late
FROM shelf_events e LEFT JOIN b ON e.book_id = b.book_id)
SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, ingested_at, null_key, null_value, bad_flag,
  bad_rating, unknown_book, late, (null_key OR bad_flag OR bad_rating OR unknown_book) AS quarantine FROM f"""


def chain_violations(spark, base_dir):
    return quality.chain_violations(_state(spark, base_dir))


CHAIN_VIOLATIONS_SQL = STATE_ONLY + """
SELECT * FROM (SELECT user_id, book_id, is_read, rating, is_reviewed,
  CASE WHEN is_read = 0 AND rating > 0 THEN 'rated_unread' WHEN is_read = 0 AND is_reviewed = 1 THEN 'reviewed_unread'
       WHEN is_reviewed = 1 AND rating = 0 THEN 'reviewed_unrated' END AS kind FROM current_state)
WHERE kind IS NOT NULL"""


def orphan_book_events(spark, base_dir):
    return quality.orphan_book_events(_events(spark, base_dir), read_table(spark, base_dir, "books"))


ORPHAN_BOOK_EVENTS_SQL = """
SELECT book_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(updated_at) AS first_seen
FROM shelf_events WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
GROUP BY book_id"""


def arrival_lag_report(spark, base_dir):
    return quality.arrival_lag_report(_events(spark, base_dir))


ARRIVAL_LAG_REPORT_SQL = """
SELECT CAST(to_timestamp(floor(epoch_us(ingested_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS n_rows,
  count(*) FILTER (WHERE floor((epoch_us(ingested_at) - epoch_us(updated_at)) / 1000000) > 86400) AS n_late,
  max(floor((epoch_us(ingested_at) - epoch_us(updated_at)) / 1000000))::BIGINT AS max_lag
FROM shelf_events GROUP BY 1"""


def catalogue_checks(spark, base_dir):
    return quality.catalogue_checks(read_table(spark, base_dir, "books"))


CATALOGUE_CHECKS_SQL = """
WITH f AS (SELECT book_id,
  coalesce(title <> regexp_replace(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), false) AS bad_title,
  coalesce(publication_year < 1450 OR publication_year > 2017, false) AS bad_year,
  coalesce(num_pages = 0, false) AS bad_pages,
  (isbn13 IS NOT NULL AND NOT coalesce(regexp_matches(isbn13, '^[0-9]{13}$') AND
    (list_sum(list_transform(range(13), lambda i: CAST(substr(isbn13, i + 1, 1) AS INTEGER) * CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)) % 10 = 0), false)) AS bad_isbn,
  author_name IS NULL AS no_author FROM books)
SELECT * FROM f WHERE bad_title OR bad_year OR bad_pages OR bad_isbn OR no_author"""


def served_list_checks(spark, base_dir):
    return quality.served_list_checks(read_table(spark, base_dir, "served_recs"), read_table(spark, base_dir, "books"))


# ---------------------------------------------------------------- catalogue and readers

def _membership(spark, base_dir):
    return cat.genre_membership(read_table(spark, base_dir, "genre_lists"), read_table(spark, base_dir, "books"))


def genre_membership(spark, base_dir):
    return _membership(spark, base_dir)


GENRE_MEMBERSHIP_SQL = """
SELECT book_id, genre, count(DISTINCT source) AS n_sources FROM (
  SELECT lower(regexp_replace(genre, '^\\s+|\\s+$', '', 'g')) AS genre, source, unnest(book_ids) AS book_id
  FROM genre_lists) WHERE genre IS NOT NULL AND book_id IS NOT NULL AND book_id IN (SELECT book_id FROM books)
GROUP BY book_id, genre"""


def edition_groups(spark, base_dir):
    return cat.edition_groups(read_table(spark, base_dir, "books"))


def book_popularity(spark, base_dir):
    return cat.book_popularity(_state(spark, base_dir), read_table(spark, base_dir, "books"))


BOOK_POPULARITY_SQL = STATE_ONLY + """
SELECT b.book_id, b.title, count(c.book_id) AS n_shelved, count(*) FILTER (WHERE c.is_read = 1) AS n_read,
  count(*) FILTER (WHERE c.rating BETWEEN 1 AND 5) AS n_rated,
  avg(c.rating) FILTER (WHERE c.rating BETWEEN 1 AND 5) AS mean_rating,
  count(*) FILTER (WHERE c.is_reviewed = 1) AS n_reviewed
FROM books b LEFT JOIN current_state c ON b.book_id = c.book_id GROUP BY b.book_id, b.title"""


def genre_top_books(spark, base_dir, k: int = 10):
    return cat.genre_top_books(_engaged(spark, base_dir), _membership(spark, base_dir), k)


GENRE_TOP_BOOKS_SQL = ENGAGED_ONLY + """,
m AS (""" + GENRE_MEMBERSHIP_SQL + """),
r AS (SELECT book_id, count(DISTINCT user_id) AS n_readers FROM engaged GROUP BY book_id),
x AS (SELECT m.genre, m.book_id, r.n_readers,
  row_number() OVER (PARTITION BY m.genre ORDER BY r.n_readers DESC, m.book_id) AS rank
  FROM m JOIN r ON m.book_id = r.book_id)
SELECT genre, rank::INTEGER AS rank, book_id, n_readers FROM x WHERE rank <= 10"""


def reader_genre_mix(spark, base_dir):
    return cat.reader_genre_mix(_engaged(spark, base_dir), _membership(spark, base_dir))


READER_GENRE_MIX_SQL = ENGAGED_ONLY + """,
m AS (""" + GENRE_MEMBERSHIP_SQL + """),
t AS (SELECT user_id, count(DISTINCT book_id) AS total FROM engaged GROUP BY user_id)
SELECT e.user_id, m.genre, count(DISTINCT e.book_id) AS n_books, count(DISTINCT e.book_id) / any_value(t.total) AS share
FROM engaged e JOIN m ON e.book_id = m.book_id JOIN t ON e.user_id = t.user_id GROUP BY e.user_id, m.genre"""


def reader_rating_stats(spark, base_dir):
    return cat.reader_rating_stats(_state(spark, base_dir))


READER_RATING_STATS_SQL = STATE_ONLY + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
  count(*) FILTER (WHERE rating = 5) AS n_five FROM current_state WHERE rating BETWEEN 1 AND 5 GROUP BY user_id"""


def monthly_chain_funnel(spark, base_dir):
    return cat.monthly_chain_funnel(_state(spark, base_dir))


MONTHLY_CHAIN_FUNNEL_SQL = STATE_ONLY + """
SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_shelved,
  count(*) FILTER (WHERE is_read = 1) AS n_read,
  count(*) FILTER (WHERE is_read = 1 AND rating BETWEEN 1 AND 5) AS n_rated,
  count(*) FILTER (WHERE is_read = 1 AND rating BETWEEN 1 AND 5 AND is_reviewed = 1) AS n_reviewed,
  count(DISTINCT user_id) AS n_readers FROM current_state GROUP BY 1"""


def book_reader_counts_approx(spark, base_dir):
    return cat.book_reader_counts_approx(_events(spark, base_dir))


def book_rating_median_approx(spark, base_dir):
    return cat.book_rating_median(_engaged(spark, base_dir))


BOOK_RATING_MEDIAN_APPROX_SQL = ENGAGED_ONLY + """,
r AS (SELECT book_id, rating, row_number() OVER (PARTITION BY book_id ORDER BY rating) AS i,
  count(*) OVER (PARTITION BY book_id) AS n FROM engaged WHERE rating BETWEEN 1 AND 5)
SELECT book_id, n AS n_ratings, rating AS median_est FROM r WHERE i = CAST(ceil(n / 2.0) AS BIGINT)"""


# ---------------------------------------------------------------- logged recommendations

def served_precision(spark, base_dir):
    return served_ops.served_precision(read_table(spark, base_dir, "served_recs"), _events(spark, base_dir))


def served_map(spark, base_dir):
    return served_ops.served_map(read_table(spark, base_dir, "served_recs"), _events(spark, base_dir))


def recommendation_coverage(spark, base_dir):
    return served_ops.recommendation_coverage(read_table(spark, base_dir, "served_recs"),
                                              read_table(spark, base_dir, "books"))


_SERVED_LISTS = """
WITH lb AS (SELECT run_id, user_id, book_id, min(pos) AS p FROM served_recs GROUP BY ALL),
ls AS (SELECT run_id, user_id, min(served_at) AS served_at FROM served_recs GROUP BY ALL),
books_ranked AS (SELECT lb.run_id, lb.user_id, lb.book_id,
  row_number() OVER (PARTITION BY lb.run_id, lb.user_id ORDER BY p, book_id) AS rk, ls.served_at
  FROM lb JOIN ls USING (run_id, user_id)),
last AS (SELECT user_id, book_id, max(updated_at) AS t FROM shelf_events
  WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY ALL),
rel AS (SELECT ls.run_id, ls.user_id, count(l.book_id) AS n_rel FROM ls LEFT JOIN last l
  ON l.user_id = ls.user_id AND l.t > ls.served_at GROUP BY ALL),
hits AS (SELECT b.run_id, b.user_id, b.rk, (l.t IS NOT NULL AND l.t > b.served_at) AS hit
  FROM books_ranked b LEFT JOIN last l ON l.user_id = b.user_id AND l.book_id = b.book_id)"""

SERVED_PRECISION_SQL = _SERVED_LISTS + """,
pl AS (SELECT r.run_id, r.user_id, count(*) FILTER (WHERE h.hit AND h.rk <= 10) / 10.0 AS p10,
  count(*) FILTER (WHERE h.hit AND h.rk <= 20) / 20.0 AS p20
  FROM rel r LEFT JOIN hits h USING (run_id, user_id) GROUP BY ALL)
SELECT run_id, 10 AS k, avg(p10) AS precision, count(*) AS n_lists FROM pl GROUP BY run_id
UNION ALL SELECT run_id, 20 AS k, avg(p20) AS precision, count(*) AS n_lists FROM pl GROUP BY run_id"""

SERVED_MAP_SQL = _SERVED_LISTS + """,
h2 AS (SELECT run_id, user_id, rk, row_number() OVER (PARTITION BY run_id, user_id ORDER BY rk) AS nth
  FROM hits WHERE hit),
ap AS (SELECT r.run_id, r.user_id, CASE WHEN r.n_rel > 0 THEN coalesce(sum(h2.nth / h2.rk), 0) / r.n_rel ELSE 0 END AS ap
  FROM rel r LEFT JOIN h2 USING (run_id, user_id) GROUP BY r.run_id, r.user_id, r.n_rel)
SELECT run_id, avg(ap) AS map, count(*) AS n_lists FROM ap GROUP BY run_id"""

RECOMMENDATION_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM served_recs),
nb AS (SELECT count(DISTINCT book_id) AS n FROM books),
per_run AS (SELECT run_id, count(DISTINCT user_id) AS n_lists, count(DISTINCT book_id) AS n_books_recommended,
  count(*) AS n_rows FROM r GROUP BY run_id),
pb AS (SELECT run_id, book_id, count(*) AS x FROM r GROUP BY ALL),
top AS (SELECT run_id, max(x) AS top FROM pb GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM r),
full_counts AS (SELECT runs.run_id, b.book_id, coalesce(pb.x, 0) AS x FROM runs CROSS JOIN (SELECT DISTINCT book_id FROM books) b
  LEFT JOIN pb ON pb.run_id = runs.run_id AND pb.book_id = b.book_id),
ranked AS (SELECT run_id, x, row_number() OVER (PARTITION BY run_id ORDER BY x) AS i FROM full_counts),
g AS (SELECT run_id, sum((2 * i - (SELECT n FROM nb) - 1) * x) / ((SELECT n FROM nb) * sum(x)) AS gini FROM ranked GROUP BY run_id)
SELECT p.run_id, p.n_lists, p.n_books_recommended, p.n_books_recommended / (SELECT n FROM nb) AS coverage,
  t.top / p.n_rows AS top_share, coalesce(g.gini, 0) AS gini
FROM per_run p JOIN top t USING (run_id) LEFT JOIN g USING (run_id)"""


EDITION_GROUPS_SQL = """
SELECT work_id, count(*) AS n_editions, list_sort(list(book_id)) AS book_ids, min(nt) AS norm_title,
  count(DISTINCT nt) AS n_titles
FROM (SELECT work_id, book_id,
  lower(regexp_replace(regexp_replace(title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nt FROM books)
GROUP BY work_id"""

SERVED_LIST_CHECKS_SQL = """
WITH d AS (SELECT run_id, user_id, pos, book_id, score, served_at, count(*) AS copies FROM served_recs GROUP BY ALL),
per AS (SELECT run_id, user_id, sum(copies) AS n_rows, count(*) AS n_distinct, count(DISTINCT book_id) AS n_books,
  max(pos) AS max_pos, count(DISTINCT pos) FILTER (WHERE pos >= 1) AS n_pos,
  sum(CASE WHEN score IS NULL THEN copies ELSE 0 END) AS n_null FROM d GROUP BY ALL),
unk AS (SELECT run_id, user_id,
  count(DISTINCT book_id) FILTER (WHERE book_id NOT IN (SELECT book_id FROM books)) AS n_unknown
  FROM served_recs GROUP BY ALL),
bp AS (SELECT run_id, user_id, pos, min(score) AS lo, max(score) AS hi FROM served_recs WHERE score IS NOT NULL
  GROUP BY ALL),
ord AS (SELECT run_id, user_id, bool_and(coalesce(lo >= later_hi, true)) AS ok FROM (
  SELECT *, max(hi) OVER (PARTITION BY run_id, user_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
  AS later_hi FROM bp) GROUP BY ALL)
SELECT p.run_id, p.user_id, p.n_rows::BIGINT AS n_rows, (p.n_rows - p.n_distinct)::BIGINT AS n_repeated_rows,
  (p.n_distinct - p.n_books)::BIGINT AS n_duplicate_books, (greatest(p.max_pos, 0) - p.n_pos)::BIGINT AS missing_pos,
  p.n_null::BIGINT AS n_null_scores, coalesce(u.n_unknown, 0)::BIGINT AS n_unknown_books,
  coalesce(o.ok, true) AS score_order_ok
FROM per p LEFT JOIN unk u USING (run_id, user_id) LEFT JOIN ord o USING (run_id, user_id)"""
