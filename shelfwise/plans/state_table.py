"""The current-state table as a maintained dataset: create it, merge batches into it.

The table is a versioned log (see ``streaming.store``): a merge writes the batch's
reduced states as a new delta part in O(batch), and every few merges a base part
compacts the log. Reads reduce base plus later deltas with the same max-of-struct rule,
so merging is idempotent and order-free: merging a batch twice changes nothing, and
merging batches in any grouping gives the state of all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.shelf_state import EVENT_COLUMNS, current_shelf_state
from shelfwise.sources.tables import SHELF_EVENTS
from shelfwise.streaming.store import list_parts, read_log, write_part


def create_state_table(events: DataFrame, table_dir: str) -> None:
    """Start a table from an event log (its current state becomes base part 0); fail if there is a table."""
    if list_parts(events.sparkSession, table_dir):
        raise FileExistsError(f"state table already exists: {table_dir}")
    write_part(current_shelf_state(events.select(*EVENT_COLUMNS)), table_dir, "base", 0)


def read_state_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_shelf_state(read_log(spark, table_dir, SHELF_EVENTS))


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, compact_every: int = 8) -> int:
    """Merge a batch of events in place; returns the part id it was written under."""
    parts = list_parts(spark, table_dir)
    part_id = (max(b for _, b in parts) + 1) if parts else 0
    while not write_part(current_shelf_state(batch.select(*EVENT_COLUMNS)), table_dir, "delta", part_id):
        part_id += 1  # another merge took this id meanwhile
    if compact_every and part_id % compact_every == 0:
        write_part(read_state_table(spark, table_dir), table_dir, "base", part_id)
    return part_id
