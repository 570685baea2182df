"""Removal of long byte strings that occur more than once in the corpus, by suffix arrays.

A suffix array of a whole corpus fits no machine, so equal strings are first brought
together. Every window of the given length elects an anchor, the 32 bytes with the least
hash in it; equal windows elect equal anchors. Neighbouring windows with the same anchor
form a segment. Only segments that share an anchor with another one can hold a repeated
window. Equal segments are repeated as a whole. The distinct segments of an anchor go to one
shard, where a suffix array finds the windows they have in common.

An anchor with very many distinct segments, such as the edge of a passage quoted all over
the corpus, would overload its shard. Its windows are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import documents, numbered, stored
from shelfwise.llm.suffix_array import permuted_common_prefixes, suffix_array
from shelfwise.llm.words import Spans, mix, slices
from shelfwise.session import ship_package

ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 20
MOST_SEGMENTS = 10_000
MARK = "segment long, begin int, end int"


def segments(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Row, start, end, anchor hash and content hash of each segment of a slice's texts."""
    n_windows = len(data) - window + 1
    if n_windows < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    content = Spans(data)
    grams = content.runs(ANCHOR_BYTES)
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    reach, span = window - ANCHOR_BYTES + 1, 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    torn = np.zeros(n_windows + 1, np.int64)
    borders = np.unique(offsets[1:-1])
    np.add.at(torn, np.clip(borders - window + 1, 0, n_windows), 1)
    np.add.at(torn, np.minimum(borders, n_windows), -1)
    whole = np.cumsum(torn[:-1]) == 0
    turn = anchors[1:] != anchors[:-1]
    starts = np.flatnonzero(whole & np.append(True, turn | ~whole[:-1]))
    ends = np.flatnonzero(whole & np.append(turn | ~whole[1:], True)) + window
    return (np.searchsorted(offsets, starts, "right") - 1, starts, ends, grams[anchors[starts]],
            content.hash(starts, ends))


def _listed(rows: DataFrame, window: int) -> DataFrame:
    """Distinct segments of each row: row, anchor, segment, copies (within the row)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                row, _, _, anchor, segment = segments(data, offsets, window)
                _, one, copies = np.unique(segment ^ mix(row.astype(np.uint64)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row[one])), pa.array(anchor[one].view(np.int64)),
                     pa.array(segment[one].view(np.int64)), pa.array(copies)], names=["row", "anchor", "segment", "copies"])

    return rows.select("row", "text").mapInArrow(run, "row long, anchor long, segment long, copies long")


def _cut_out(asked: DataFrame, window: int) -> DataFrame:
    """The bytes of the segments in the list ``asked`` of each row: anchor, segment, copies, body."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(0)):
                row, starts, ends, anchor, segment = segments(data, offsets, window)
                edges = np.searchsorted(row, np.arange(len(offsets)))
                out = []
                for k in range(len(offsets) - 1):
                    place = dict(zip(segment[edges[k]:edges[k + 1]].view(np.int64).tolist(), range(edges[k], edges[k + 1])))
                    for wish in batch.column(1)[first + k].as_py():
                        at = place[wish["segment"]]
                        out.append((anchor[at].astype(np.int64), wish["segment"], wish["copies"], data[starts[at]:ends[at]].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["anchor", "segment", "copies", "body"])

    return asked.select("text", "asked").mapInArrow(run, "anchor long, segment long, copies long, body binary")


def repeated_windows(bodies: list[bytes], copies: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(segment number, begin, end) of all that repeated windows cover in ``bodies``, by one suffix array."""
    lengths = np.array([len(b) for b in bodies])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8).astype(np.int64) + 2
    text[starts[1:] - 1] = 1
    text = np.append(text, 0)
    array = suffix_array(text)
    shared = permuted_common_prefixes(text, array, starts[:-1], int(lengths.max()) + 8)
    again = np.zeros(len(text), bool)
    long = shared[array] >= window
    again[array[long]] = True
    again[array[np.flatnonzero(long) - 1]] = True
    owner = np.repeat(np.arange(len(bodies)), lengths + 1)
    again = again[:-1] | (copies[owner] > 1)
    again &= starts[1:][owner] - 1 - np.arange(len(owner)) >= window
    begin = np.flatnonzero(again & ~np.append(False, again[:-1]))
    end = np.flatnonzero(again & ~np.append(again[1:], False)) + window
    return owner[begin], begin - starts[owner[begin]], end - starts[owner[begin]]


def _match(pieces: DataFrame, window: int) -> DataFrame:
    """What repeated windows cover in segments, one suffix array for the anchors that fill a shard."""
    def shard(held: list[tuple]) -> pa.RecordBatch:
        names, copies, bodies = zip(*held)
        owner, begin, end = repeated_windows(list(bodies), np.array(copies), window)
        return pa.RecordBatch.from_arrays([pa.array(np.array(names, np.int64)[owner]), pa.array(begin, pa.int32()),
                                           pa.array(end, pa.int32())], names=["segment", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and anchor != last:
                    yield shard(held)
                    held, size = [], 0
                held.append(piece)
                size, last = size + len(piece[-1]), anchor
        if held:
            yield shard(held)

    return (pieces.select("anchor", "segment", "copies", "body").repartition("anchor")
            .sortWithinPartitions("anchor", "segment").mapInArrow(run, MARK))


def _count_windows(pieces: DataFrame, window: int) -> DataFrame:
    """The same for segments of crowded anchors, by counting every window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, copies, body in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                at = np.arange(len(body) - window + 1)
                hashes = Spans(np.frombuffer(body, np.uint8)).runs(window).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), name)), pa.array(at, pa.int32()), pa.array(hashes),
                                                  pa.array(np.full(len(at), copies))], names=["segment", "begin", "window", "copies"])

    single = pieces.mapInArrow(run, "segment long, begin int, window long, copies long")
    twice = single.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    return single.join(twice, "window").select("segment", "begin", (F.col("begin") + window).alias("end"))


def _without(texts: DataFrame, window: int) -> DataFrame:
    """Apply the list ``marks`` of each row: row, n_bytes, removed spans and the bytes kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                n_rows = len(offsets) - 1
                marks = batch.column(2).slice(first, n_rows).flatten()
                known, begin, end = (marks.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                depth = np.zeros(len(data) + 1, np.int64)
                if len(known):
                    order = np.argsort(known, kind="stable")
                    known, begin, end = known[order], begin[order].astype(np.int64), end[order].astype(np.int64)
                    _, starts, ends, _, segment = segments(data, offsets, window)
                    low, high = (np.searchsorted(known, segment.view(np.int64), side) for side in ("left", "right"))
                    use = np.repeat(np.arange(len(segment)), high - low)
                    mark = np.arange(len(use)) - np.repeat(np.cumsum(high - low) - high, high - low)
                    np.add.at(depth, starts[use] + begin[mark], 1)
                    np.add.at(depth, np.where(end[mark] < 0, ends[use], starts[use] + end[mark]), -1)
                gone = np.cumsum(depth)[:-1] > 0
                border = np.zeros(len(data) + 1, bool)
                border[offsets] = True
                opens = np.flatnonzero(gone & (border[:-1] | ~np.append(False, gone[:-1])))
                closes = np.flatnonzero(gone & (border[1:] | ~np.append(gone[1:], False))) + 1
                owner = np.searchsorted(offsets, opens, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(opens - offsets[owner]), pa.array(closes - offsets[owner])], ["start", "end"])
                edges = np.searchsorted(owner, np.arange(n_rows + 1))
                left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.Array.from_buffers(pa.large_binary(), n_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n_rows), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans), kept.cast(pa.binary())],
                    names=["row", "n_bytes", "spans", "kept"])

    return texts.select("row", "text", "marks").mapInArrow(
        run, "row long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def remove_repeats(docs: DataFrame, window: int = 200, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Take out of each text of ``docs`` every byte that a repeated string of ``window`` bytes covers.

    Texts count as UTF-8 bytes, a null text as empty. A string is repeated if it starts at
    two places, in two texts or one; the places may overlap. All strings are judged on the
    texts as given, and none reaches from one text into the next. Returns ``row`` (see
    ``numbered``), ``n_bytes``, ``spans`` (start and end of each removed run) and ``kept``
    (the bytes left, joined). ``window`` is at least 64.
    """
    ship_package(docs.sparkSession)
    rows = numbered(docs, "text")
    listed = _listed(rows, window)
    anchors = (listed.groupBy("anchor").agg(F.sum("copies").alias("times"), F.min("segment").alias("x"), F.max("segment").alias("y"))
               .where("times > 1").select("anchor", (F.col("x") == F.col("y")).alias("alone")))
    met = stored(listed.join(anchors, "anchor"))
    distinct = stored(met.where("not alone").groupBy("anchor", "segment")
                      .agg(F.sum("copies").alias("copies"), F.min("row").alias("row")))
    crowded = stored(distinct.groupBy("anchor").count().where(F.col("count") > most_segments).select("anchor"))

    def pieces(of: DataFrame) -> DataFrame:
        wishes = of.groupBy("row").agg(F.collect_list(F.struct("segment", "copies")).alias("asked"))
        return _cut_out(rows.join(wishes, "row"), window)

    covered = _match(pieces(distinct.join(crowded, "anchor", "left_anti")), window)
    if not crowded.isEmpty():
        covered = covered.unionByName(_count_windows(pieces(distinct.join(crowded, "anchor", "left_semi")), window))
    whole = met.where("alone").select("row", "segment", F.lit(0).alias("begin"), F.lit(-1).alias("end"))
    marks = (met.where("not alone").select("row", "segment").join(covered, "segment").unionByName(whole)
             .groupBy("row").agg(F.collect_list(F.struct("segment", "begin", "end")).alias("marks")))
    none = F.array().cast("array<struct<segment:long,begin:int,end:int>>")
    return _without(rows.join(marks, "row", "left").withColumn("marks", F.coalesce("marks", none)), window)


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 200 bytes and more."""
    docs = documents(spark, base_dir)
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["end"] - s["start"])
    found = remove_repeats(docs).select("row", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                        F.sha2("kept", 256).alias("kept_sha256"))
    return numbered(docs, "doc_id").join(found, "row").drop("row")
