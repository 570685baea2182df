"""Current shelf state: one row per (reader, book) from the event log.

The state chosen for a pair is the row with the latest ``updated_at``, then the latest
``ingested_at``, then the highest ``rating``, ``is_read`` and ``is_reviewed`` (nulls lowest).
That choice is a ``max`` over a struct in exactly that field order: Spark orders structs
field by field with nulls first, so the maximum is the wanted row. As an aggregate it is
partially combined before the shuffle, which collapses repeated deliveries map-side and
keeps a hot reader's repeats from reaching one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["user_id", "book_id", "is_read", "rating", "is_reviewed", "updated_at", "ingested_at"]
_PRECEDENCE = ["updated_at", "ingested_at", "rating", "is_read", "is_reviewed"]


def state_key() -> Column:
    """Struct whose maximum is the current state of a pair."""
    return F.struct(*[F.col(c) for c in _PRECEDENCE])


def current_shelf_state(events: DataFrame) -> DataFrame:
    """Reduce shelf events to the current state per (user_id, book_id)."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .groupBy("user_id", "book_id")
        .agg(F.max(state_key()).alias("_s"))
        .select("user_id", "book_id", *[F.col(f"_s.{c}").alias(c) for c in EVENT_COLUMNS[2:]])
    )


def shelf_state_as_of(events: DataFrame, as_of) -> DataFrame:
    """The shelf as it stood at ``as_of``: only rows both updated and ingested by then."""
    t = F.lit(as_of).cast("timestamp")
    return current_shelf_state(events.where((F.col("updated_at") <= t) & (F.col("ingested_at") <= t)))


def shelf_history(events: DataFrame) -> DataFrame:
    """Every state of a reader's book with the time it held: ``valid_from`` to ``valid_to``.

    Rows take their place by ``updated_at``, however late they arrive; of several with the same
    time the one that ``current_shelf_state`` prefers counts. Successive equal states are one
    interval, and a state that comes back begins a new one. The current state has no
    ``valid_to``. Rows without a reader or a book are left out.
    """
    state = ["is_read", "rating", "is_reviewed"]
    known = events.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    moments = known.groupBy("user_id", "book_id", "updated_at").agg(F.max(state_key()).alias("_s")).select(
        "user_id", "book_id", "updated_at", *[F.col(f"_s.{c}").alias(c) for c in state])
    in_time = Window.partitionBy("user_id", "book_id").orderBy("updated_at")
    same = F.lag(F.lit(True)).over(in_time).isNotNull()
    for column in state:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(in_time))
    starts = moments.withColumn("_same", same).where(~F.col("_same"))
    return starts.select("user_id", "book_id", *state, F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(in_time).alias("valid_to"))


def upsert_shelf_state(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of events into a current-state table.

    The merge is the same max-of-struct reduction over the union, so it is associative,
    commutative and idempotent: batches can be merged one at a time in any grouping, and
    merging the same batch twice changes nothing.
    """
    return current_shelf_state(current.select(*EVENT_COLUMNS).unionByName(batch.select(*EVENT_COLUMNS)))


def is_engaged() -> Column:
    """Read, reviewed and rated; a null in any of the three fails."""
    return F.coalesce(
        (F.col("is_read") == 1) & (F.col("is_reviewed") == 1) & (F.col("rating") > 0), F.lit(False))


def engaged_rows(state: DataFrame) -> DataFrame:
    """Current-state rows that are read, reviewed and rated: (user_id, book_id, rating)."""
    return state.where(is_engaged()).select("user_id", "book_id", "rating")
