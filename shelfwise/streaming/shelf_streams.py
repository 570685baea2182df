"""Structured Streaming jobs over the shelf event log.

The source is a folder of Parquet event files read with ``readStream`` in file order
(oldest first), which is arrival (``ingested_at``) order. Each job runs a
``foreachBatch`` sink whose work is keyed by batch id (see ``streaming.store``) and
keeps Spark's checkpoint for source progress, so a stop at any point followed by a
restart from the same folders yields the same final tables as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.vectors import utc_day
from shelfwise.operators.shelf_state import EVENT_COLUMNS, current_shelf_state, is_engaged, state_key
from shelfwise.sources.tables import SHELF_EVENTS
from shelfwise.streaming.store import list_parts, part_path, read_log, read_parts, write_part

DAY_US = 86_400_000_000


def event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Shelf events as a stream, a bounded number of files per micro-batch."""
    return (spark.readStream.schema(SHELF_EVENTS).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def _run(stream: DataFrame, handler, checkpoint_dir: str, until_done: bool = True, max_batches: int | None = None):
    """Run ``handler`` over the stream; by default until the available input is consumed."""
    counter = {"n": 0}

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        counter["n"] += 1

    writer = stream.writeStream.foreachBatch(wrapped).option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(availableNow=True).start() if until_done else writer.trigger(processingTime="0 seconds").start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and counter["n"] < max_batches:
            query.awaitTermination(0.2)
        query.stop()
    return query


# ---------------------------------------------------------------- current shelf state

def upsert_current_shelf(batch: DataFrame, batch_id: int, table_dir: str, compact_every: int = 8) -> None:
    """Merge one micro-batch into the current-state table (idempotent per batch id).

    Every ``compact_every``-th micro-batch is reduced together with the log before it, and so is written once.
    """
    events, kind = batch.select(*EVENT_COLUMNS), "delta"
    if compact_every and (batch_id + 1) % compact_every == 0:
        events, kind = read_log(batch.sparkSession, table_dir, SHELF_EVENTS, upto=batch_id - 1).unionByName(events), "base"
    write_part(current_shelf_state(events), table_dir, kind, batch_id)


def read_current_shelf(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state table: newest base merged with the later deltas."""
    return current_shelf_state(read_log(spark, table_dir, SHELF_EVENTS))


def run_current_shelf(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, compact_every: int = 8, max_batches: int | None = None) -> DataFrame:
    _run(event_stream(spark, source_dir, files_per_batch),
         lambda b, i: upsert_current_shelf(b, i, table_dir, compact_every), checkpoint_dir,
         max_batches=max_batches)
    return read_current_shelf(spark, table_dir)


# ---------------------------------------------------------------- daily activity with a watermark

STATE_SCHEMA = T.StructType([
    T.StructField("max_all", T.LongType()),        # max updated_at (us) of everything seen
    T.StructField("last_ing", T.LongType()),       # greatest ingested_at (us) seen
    T.StructField("max_before_last", T.LongType()),  # max updated_at of rows before last_ing
    T.StructField("closed_day", T.IntegerType()),  # days (unix date) below this are emitted
])
ACTIVITY_SCHEMA = "book_id long, day date, n_events long, n_read long, n_rated long"
LATE_COLUMNS = EVENT_COLUMNS + ["lag"]


def _earlier_max(batch: DataFrame, state: dict) -> DataFrame:
    """Each row's max updated_at over rows that arrived strictly earlier (all batches).

    Within the batch, a per-day prefix over daily maxima (a small table) is combined with
    a range window inside each arrival day, so no task sees more than one day of rows.
    """
    rows = batch.withColumn("_ing", F.unix_micros("ingested_at")).withColumn("_upd", F.unix_micros("updated_at"))
    rows = rows.withColumn("_iday", F.floor(F.col("_ing") / DAY_US))
    daily = rows.groupBy("_iday").agg(F.max("_upd").alias("_dmax"))
    before = Window.orderBy("_iday").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("_iday", F.max("_dmax").over(before).alias("_prev_days"))
    within = Window.partitionBy("_iday").orderBy("_ing").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.join(F.broadcast(daily), "_iday").withColumn("_within", F.max("_upd").over(within))
    last, max_all, max_before = state["last_ing"], state["max_all"], state["max_before_last"]
    if last is None:
        carried = F.lit(None).cast("long")
    else:
        carried = F.when(F.col("_ing") > F.lit(last), F.lit(max_all)).otherwise(F.lit(max_before))
    return rows.withColumn("_earlier", F.greatest(carried, F.col("_prev_days"), F.col("_within")))


def _read_state(spark: SparkSession, root: str, batch_id: int) -> dict:
    prior = [b for k, b in list_parts(spark, root) if k == "part" and b < batch_id]
    if not prior:
        return {"max_all": None, "last_ing": None, "max_before_last": None, "closed_day": None}
    row = spark.read.schema(STATE_SCHEMA).parquet(part_path(root, "part", max(prior))).first()
    return row.asDict()


def activity_batch(batch: DataFrame, batch_id: int, out_dir: str, delay_days: int = 3) -> None:
    """Classify late rows, add partial day counts and emit the days the watermark closed."""
    spark = batch.sparkSession
    state_dir, late_dir = f"{out_dir}/state", f"{out_dir}/late"
    partial_dir, emitted_dir = f"{out_dir}/partial", f"{out_dir}/emitted"
    if any(b == batch_id for _, b in list_parts(spark, state_dir)):
        return  # the whole batch finished before a restart
    state = _read_state(spark, state_dir, batch_id)
    rows = _earlier_max(batch.select(*EVENT_COLUMNS), state).checkpoint(eager=True)
    watermark = F.col("_earlier") - F.lit(delay_days * DAY_US)
    flagged = rows.withColumn("_wm", watermark).withColumn(
        "_late", F.coalesce(F.col("_upd") < F.col("_wm"), F.lit(False)))

    late = flagged.where("_late").select(
        *EVENT_COLUMNS, F.floor((F.col("_wm") - F.col("_upd")) / F.lit(1_000_000)).cast("long").alias("lag"))
    write_part(late, late_dir, "part", batch_id)

    kept = flagged.where(~F.col("_late") & F.col("book_id").isNotNull())
    partial = kept.groupBy("book_id", utc_day("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("is_read") == 1, 1)).alias("n_read"),
        F.count(F.when(F.col("rating") > 0, 1)).alias("n_rated"))
    write_part(partial, partial_dir, "part", batch_id)

    summary = rows.agg(F.max("_upd").alias("m"), F.max("_ing").alias("last")).first()
    max_all = max([v for v in (state["max_all"], summary["m"]) if v is not None], default=None)
    last_ing = summary["last"] if summary["last"] is not None else state["last_ing"]
    if summary["last"] is None:
        max_before = state["max_before_last"]
    else:
        inside = rows.where(F.col("_ing") < F.lit(summary["last"])).agg(F.max("_upd")).first()[0]
        carried = state["max_all"] if (state["last_ing"] is None or state["last_ing"] < summary["last"]) \
            else state["max_before_last"]
        max_before = max([v for v in (inside, carried) if v is not None], default=None)

    closed = state["closed_day"]
    if max_all is not None:
        # Day d is closed once its end (d + 1 days) is at or before the watermark.
        new_closed = (max_all - delay_days * DAY_US) // DAY_US
        if closed is None or new_closed > closed:
            lo = closed if closed is not None else -(10 ** 9)
            emit = (read_parts(spark, partial_dir, ACTIVITY_SCHEMA)
                    .where((F.unix_date("day") >= lo) & (F.unix_date("day") < new_closed))
                    .groupBy("book_id", "day").agg(*[F.sum(c).cast("long").alias(c)
                                                     for c in ("n_events", "n_read", "n_rated")]))
            write_part(emit, emitted_dir, "part", batch_id)
            closed = int(new_closed)
    new_state = spark.createDataFrame([(max_all, last_ing, max_before, closed)], STATE_SCHEMA)
    write_part(new_state, state_dir, "part", batch_id)


def read_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Day counts as of the end of the input so far: emitted days plus those still open.

    Open days are summed when read and never written as final, so a later run that finds
    more files goes on counting them.
    """
    states = [b for _, b in list_parts(spark, f"{out_dir}/state")]
    closed = _read_state(spark, f"{out_dir}/state", max(states) + 1)["closed_day"] if states else None
    still_open = read_parts(spark, f"{out_dir}/partial", ACTIVITY_SCHEMA)
    if closed is not None:
        still_open = still_open.where(F.unix_date("day") >= closed)
    still_open = still_open.groupBy("book_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_events", "n_read", "n_rated")])
    return read_parts(spark, f"{out_dir}/emitted", ACTIVITY_SCHEMA).unionByName(still_open)


def run_book_activity(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, delay_days: int = 3,
                      max_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the activity stream; return (daily counts, late rows) once the input is consumed."""
    _run(event_stream(spark, source_dir, files_per_batch),
         lambda b, i: activity_batch(b, i, out_dir, delay_days), checkpoint_dir, max_batches=max_batches)
    late_schema = T.StructType(SHELF_EVENTS.fields + [T.StructField("lag", T.LongType())])
    late = read_parts(spark, f"{out_dir}/late", late_schema)
    if max_batches is not None:
        return read_parts(spark, f"{out_dir}/emitted", ACTIVITY_SCHEMA), late
    return read_activity(spark, out_dir), late


# ---------------------------------------------------------------- readers becoming active

PAIR_SCHEMA = SHELF_EVENTS
COUNT_SCHEMA = "user_id long, delta long"
ACTIVE_SCHEMA = "user_id long, became_active_at timestamp"


def active_readers_batch(batch: DataFrame, batch_id: int, out_dir: str, threshold: int = 10,
                         compact_every: int = 8) -> None:
    """Apply one micro-batch, in arrival order, to pair states and reader counts."""
    spark = batch.sparkSession
    pairs_dir, counts_dir, active_dir = f"{out_dir}/pairs", f"{out_dir}/counts", f"{out_dir}/active"
    if any(b == batch_id for k, b in list_parts(spark, pairs_dir) if k == "delta"):
        return  # pair states are written last; the batch is complete
    rows = batch.select(*EVENT_COLUMNS).where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    # Only the log rows of this batch's pairs are reduced: few pairs come back.
    known = read_log(spark, pairs_dir, PAIR_SCHEMA, upto=batch_id - 1).join(rows, ["user_id", "book_id"], "left_semi")
    prior_pairs = current_shelf_state(known).select("user_id", "book_id", state_key().alias("_prior"))

    # Pair state after each arrival instant of the pair in this batch.
    steps = rows.groupBy("user_id", "book_id", "ingested_at").agg(F.max(state_key()).alias("_s"))
    upto = Window.partitionBy("user_id", "book_id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)
    steps = (steps.join(prior_pairs, ["user_id", "book_id"], "left")
             .withColumn("_run", F.max("_s").over(upto))
             .withColumn("_after", F.greatest(F.col("_run"), F.col("_prior"))))

    def engaged(state):
        return F.coalesce((state["is_read"] == 1) & (state["is_reviewed"] == 1) & (state["rating"] > 0), F.lit(False))

    order = Window.partitionBy("user_id", "book_id").orderBy("ingested_at")
    steps = (steps.withColumn("_e_after", engaged(F.col("_after")).cast("int"))
             .withColumn("_e_before", F.coalesce(F.lag("_e_after").over(order),
                                                 engaged(F.col("_prior")).cast("int")))
             .withColumn("_delta", F.col("_e_after") - F.col("_e_before"))).checkpoint(eager=True)

    prior_counts = (read_parts(spark, counts_dir, COUNT_SCHEMA, kind="delta", before=batch_id)
                    .join(rows.select("user_id").distinct(), "user_id", "left_semi")
                    .groupBy("user_id").agg(F.sum("delta").alias("_before")))
    already = read_parts(spark, active_dir, ACTIVE_SCHEMA, before=batch_id).select("user_id")
    per_instant = steps.groupBy("user_id", "ingested_at").agg(F.sum("_delta").alias("_d"))
    running = Window.partitionBy("user_id").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)
    counts = (per_instant.join(prior_counts, "user_id", "left")
              .withColumn("_count", F.coalesce(F.col("_before"), F.lit(0)) + F.sum("_d").over(running)))
    newly = (counts.where(F.col("_count") > threshold).join(already, "user_id", "left_anti")
             .groupBy("user_id").agg(F.min("ingested_at").alias("became_active_at")))
    write_part(newly, active_dir, "part", batch_id)
    write_part(steps.groupBy("user_id").agg(F.sum("_delta").cast("long").alias("delta")), counts_dir, "delta", batch_id)
    final_pairs = current_shelf_state(rows)
    write_part(final_pairs, pairs_dir, "delta", batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        merged = current_shelf_state(read_log(spark, pairs_dir, PAIR_SCHEMA, upto=batch_id))
        write_part(merged, pairs_dir, "base", batch_id)


def run_newly_active_readers(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1, threshold: int = 10,
                             max_batches: int | None = None) -> DataFrame:
    _run(event_stream(spark, source_dir, files_per_batch),
         lambda b, i: active_readers_batch(b, i, out_dir, threshold), checkpoint_dir, max_batches=max_batches)
    return read_parts(spark, f"{out_dir}/active", ACTIVE_SCHEMA)
