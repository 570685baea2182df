"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module keeps its own reference query as a constant beside the job; these
fragments spell out the common definitions once (current state, engaged rows and the
default split) over views named after the tables.
"""

from __future__ import annotations


def u(seed, salt: str, key: str) -> str:
    """u(seed, salt, key) in DuckDB: first 8 hex digits of md5('seed:salt:key') / 2^32."""
    return (f"(CAST('0x' || substr(md5('{seed}:' || {salt} || ':' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"
            f" / 4294967296.0)")


def q(text: str) -> str:
    return "'" + text + "'"


CURRENT_STATE = """
current_state AS (
  SELECT user_id, book_id, is_read, rating, is_reviewed, updated_at, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, book_id ORDER BY updated_at DESC, ingested_at DESC,
      rating DESC NULLS LAST, is_read DESC NULLS LAST, is_reviewed DESC NULLS LAST) AS rn
    FROM shelf_events WHERE user_id IS NOT NULL AND book_id IS NOT NULL) WHERE rn = 1)"""

ENGAGED = """
engaged AS (SELECT user_id, book_id, rating FROM current_state
  WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0)"""

ACTIVE = """
active AS (SELECT user_id, book_id, rating FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM engaged) WHERE n > 10)"""

SAMPLED = f"""
sampled AS (SELECT * FROM active WHERE {u(1, q('sample'), 'user_id')} < 0.1)"""

COHORTS = f"""
cohorts AS (SELECT DISTINCT user_id, CASE WHEN {u(1, q('split'), 'user_id')} < 0.6 THEN 'train'
  WHEN {u(1, q('split'), 'user_id')} < 0.8 THEN 'val' ELSE 'test' END AS cohort FROM sampled)"""

HOLDOUT = """
holdout AS (SELECT s.user_id, s.book_id, s.rating,
  CASE WHEN count(*) OVER (PARTITION BY s.user_id) = 1 THEN 0.0
       ELSE percent_rank() OVER (PARTITION BY s.user_id ORDER BY s.book_id) END AS pct, c.cohort
  FROM sampled s JOIN cohorts c USING (user_id))"""

SPLIT = """
split_rows AS (SELECT user_id, book_id, rating,
  CASE WHEN cohort = 'train' OR pct < 0.5 THEN 'train' ELSE cohort END AS split FROM holdout)"""

WARM = """
train_books AS (SELECT DISTINCT book_id FROM split_rows WHERE split = 'train'),
warm AS (SELECT * FROM split_rows WHERE split = 'train'
  UNION ALL SELECT s.* FROM split_rows s SEMI JOIN train_books t ON s.book_id = t.book_id WHERE s.split <> 'train')"""

STANDIN = f"""
train_users AS (SELECT DISTINCT user_id FROM split_rows WHERE split = 'train'),
user_f AS (SELECT user_id, j, (floor({u(1, "'u' || j", 'user_id')} * 17) - 8) / 8.0 AS f
  FROM train_users, range(4) t(j)),
item_f AS (SELECT book_id, j, (floor({u(1, "'i' || j", 'book_id')} * 17) - 8) / 8.0 AS f
  FROM train_books, range(4) t(j))"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


STATE_ONLY = with_ctes(CURRENT_STATE)
ENGAGED_ONLY = with_ctes(CURRENT_STATE, ENGAGED)
SPLIT_CTES = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED, COHORTS, HOLDOUT, SPLIT)
WARM_CTES = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED, COHORTS, HOLDOUT, SPLIT, WARM)
STANDIN_CTES = with_ctes(CURRENT_STATE, ENGAGED, ACTIVE, SAMPLED, COHORTS, HOLDOUT, SPLIT, WARM, STANDIN)
