"""Streaming jobs: final tables equal the batch definitions, also across a stop and restart."""

import os
import shutil

from pyspark.sql import functions as F

from shelfwise.operators.shelf_state import current_shelf_state
from shelfwise.sources.tables import read_shelf_events
from shelfwise.streaming import shelf_streams
from shelfwise.streaming.store import list_parts


def _event_files(spark, sf001, folder, files=6):
    """The event table as arrival-ordered files, oldest first."""
    (read_shelf_events(spark, sf001).repartitionByRange(files, "ingested_at")
     .sortWithinPartitions("ingested_at").write.parquet(folder))
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    for i, name in enumerate(names):
        os.utime(os.path.join(folder, name), (1_600_000_000 + i, 1_600_000_000 + i))
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_shelf_stream_survives_restart(spark, sf001, scratch):
    source = _event_files(spark, sf001, f"{scratch}/events")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    shelf_streams.run_current_shelf(spark, source, table, ckpt, compact_every=2, max_batches=3)
    final = shelf_streams.run_current_shelf(spark, source, table, ckpt, compact_every=2)
    assert _same(final, current_shelf_state(read_shelf_events(spark, sf001)))


def test_activity_stream_splits_rows_into_counted_and_late(spark, sf001, scratch):
    source = _event_files(spark, sf001, f"{scratch}/events")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    shelf_streams.run_book_activity(spark, source, out, ckpt, max_batches=2)
    counts, late = shelf_streams.run_book_activity(spark, source, out, ckpt)
    events = read_shelf_events(spark, sf001)
    with_book = events.where(F.col("book_id").isNotNull()).count()
    counted = counts.agg(F.sum("n_events")).first()[0]
    late_with_book = late.where(F.col("book_id").isNotNull()).count()
    assert counted + late_with_book == with_book
    assert counts.groupBy("book_id", "day").count().where("count > 1").count() == 0
    assert late.where("lag < 0").count() == 0


def test_activity_stream_goes_on_after_the_end_of_input(spark, sf001, scratch):
    source = _event_files(spark, sf001, f"{scratch}/events")
    names = sorted(n for n in os.listdir(source) if n.startswith("part-"))
    growing = f"{scratch}/growing"
    os.mkdir(growing)
    for some in (names[:3], names[3:]):
        for name in some:
            shutil.copy2(f"{source}/{name}", growing)
        counts, late = shelf_streams.run_book_activity(spark, growing, f"{scratch}/out", f"{scratch}/ckpt")
    whole, whole_late = shelf_streams.run_book_activity(spark, source, f"{scratch}/whole", f"{scratch}/ckpt-whole")
    assert _same(counts, whole)
    assert _same(late, whole_late)


def test_compacting_batch_is_written_once(spark, sf001, scratch):
    source, table = _event_files(spark, sf001, f"{scratch}/events", files=3), f"{scratch}/table"
    final = shelf_streams.run_current_shelf(spark, source, table, f"{scratch}/ckpt", compact_every=2)
    assert list_parts(spark, table) == [("delta", 0), ("base", 1), ("delta", 2)]
    assert _same(final, current_shelf_state(read_shelf_events(spark, sf001)))
