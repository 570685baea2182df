"""Benchmark decontamination by templates.

A template is a text with its numbers, names and units replaced by typed placeholders, so
that a question still matches after someone changed its figures or names. Runs of template
words of the benchmark are looked up in every document. For the runs found, the replaced
words are compared: within one occurrence, a value of the question must always have become
the same value. A document holds a question if consistent runs cover most of its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import documents, numbered, restrict, stored
from shelfwise.llm.words import LOWER, Spans, shingles, slices, word_spans
from shelfwise.session import ship_package

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l s ms min h hr hrs kb mb gb v w kw a hz "
         "seconds minutes hours days weeks months years meters metres miles inches feet grams kilograms pounds "
         "liters litres dollars euros cents percent").split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
WINDOW_WORDS = 8
BLOCK_WINDOWS = 1 << 20


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, value and kind (0: ordinary) of every word of a slice, and whether it may be a name that begins a sentence.

    Numbers are words with a digit. Names begin with an A-Z letter, go on in lower case and
    follow a word that ends no sentence. Units follow a number. Case and closing
    punctuation of ordinary words do not matter.
    """
    starts, ends, rows = word_spans(data, offsets)
    if not len(starts):
        return rows, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    last = data[ends - 1]
    closing = np.isin(last, np.frombuffer(b".,;:!?", np.uint8)) & (ends - starts > 1)
    lower = LOWER[data]
    values = Spans(lower).hash(starts, ends - closing)
    tally = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    within = lambda sums: sums[ends] - sums[starts]
    number = within(tally((data >= 48) & (data <= 57))) > 0
    capitals = within(tally((data >= 65) & (data <= 90)))
    follows = np.concatenate([[False], rows[1:] == rows[:-1]])
    sentence = np.concatenate([[True], np.isin(last[:-1], np.frombuffer(b".!?:|", np.uint8))]) | ~follows
    line_breaks = tally((data == 10) | (data == 13))
    sentence[1:] |= line_breaks[starts[1:]] > line_breaks[ends[:-1]]
    capital = ~number & (data[starts] >= 65) & (data[starts] <= 90) & (capitals == 1) & (ends - starts > 2)
    joined = np.frombuffer("".join(UNITS).encode(), np.uint8)
    at = np.concatenate([[0], np.cumsum([len(u) for u in UNITS])])
    unit = np.isin(values, Spans(joined).hash(at[:-1], at[1:])) & follows & np.concatenate([[False], number[:-1]])
    kinds = np.select([number, capital & ~sentence, unit], [NUMBER, NAME, UNIT], np.uint64(0))
    return rows, values, kinds, capital & (kinds == 0)


def _windows(texts: pa.Array, known: np.ndarray | None, lengths: list[int]) -> Iterator[tuple]:
    """(row, position, length, window hash, slot values) of the template windows, or of those in ``known``.

    Whether a capital at the start of a sentence is a name cannot be seen, so windows with
    such words come twice: with these as ordinary words and as names.

    Without ``known``, a text of fewer than ``WINDOW_WORDS`` words is one window of them all;
    with it, every text has windows of all ``lengths``. Such short windows say little, so
    words that begin a sentence stay ordinary there, and one of placeholders alone counts by its values.
    """
    for first, data, offsets in slices(texts):
        rows, values, kinds, opening = template(data, offsets)
        if not len(rows):
            continue
        n_rows = len(offsets) - 1
        counts = np.bincount(rows, minlength=n_rows)
        begin = np.concatenate([[0], np.cumsum(counts)])
        openings = np.concatenate([[0], np.cumsum(opening)])
        for length, named in [(WINDOW_WORDS, True), *((n, False) for n in lengths)]:
            typed = np.where(opening, NAME, kinds) if named else kinds
            hashes, in_row = shingles(np.where(typed > 0, typed, values), rows, n_rows, length)
            windows = np.bincount(in_row, minlength=n_rows)
            position = np.arange(len(hashes)) - np.concatenate([[0], np.cumsum(windows)])[:-1][in_row]
            at = begin[in_row] + position
            end = np.minimum(at + length, begin[in_row + 1])
            own = counts[in_row]
            chosen = own == length if known is None and length < WINDOW_WORDS else own >= length
            if named:
                chosen &= openings[end] > openings[at]
            if length < WINDOW_WORDS:
                ordinary = np.concatenate([[0], np.cumsum(typed == 0)])
                hashes = np.where(ordinary[end] > ordinary[at], hashes, shingles(values, rows, n_rows, length)[0])
            if known is not None:
                near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                chosen &= known[near] == hashes
            for w in np.flatnonzero(chosen):
                span = slice(at[w], end[w])
                slots = np.flatnonzero(typed[span])
                yield (first + int(in_row[w]), int(position[w]), int(end[w] - at[w]), int(hashes[w].astype(np.int64)),
                       values[span][slots].astype(np.int64).tolist())


def template_windows(texts: DataFrame, key: str, known: np.ndarray | None = None,
                     lengths: list[int] = [*range(1, WINDOW_WORDS + 1)]) -> DataFrame:
    """Template windows of ``texts`` (key, text): key, at, length, window, slots.

    Only those of ``lengths`` words, and in the sorted ``known`` if given.
    """
    ship_package(texts.sparkSession)
    held = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_windows(batch.column(1), held.value, lengths))
            rows, at, sizes, windows, slots = zip(*found) if found else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(windows, pa.int64()), pa.array(slots, pa.list_(pa.int64()))],
                names=[key, "at", "length", "window", "slots"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(run, f"{key} {kind}, at int, length int, window long, slots array<long>")


def _consistent(hits: list[dict], length: int) -> tuple[int, int, bool]:
    """Words covered by the ``hits`` whose values agree, number of their windows, and whether no value differs."""
    votes = defaultdict(Counter)
    for hit in hits:
        for asked, found in zip(hit["asked"], hit["slots"]):
            votes[asked][found] += 1
    usual = {asked: max(found, key=lambda v: (found[v], v == asked, v)) for asked, found in votes.items()}
    good = [h for h in hits if all(usual[a] == v for a, v in zip(h["asked"], h["slots"]))]
    begins = {h["asked_at"] for h in good}
    return len({b + k for b in begins for k in range(length)}), len(begins), all(h["asked"] == h["slots"] for h in good)


def best_occurrence(hits: list[dict], words: int) -> tuple[int, int, bool]:
    """The best result of ``_consistent`` for an item of ``words`` words over its occurrences in a document.

    Windows of one occurrence lie at the same distance from their places in the item, or
    at somewhat larger ones after inserted words. All hits together are tried as well, for
    items whose parts stand far from each other.
    """
    length = min(words, WINDOW_WORDS)
    at = defaultdict(list)
    for hit in hits:
        at[hit["at"] - hit["asked_at"]].append(hit)
    offsets = sorted(at)
    best, last = _consistent(hits, length), 0
    for k, offset in enumerate(offsets):
        if best[0] == words and best[2]:
            break
        while last < len(offsets) and offsets[last] <= offset + words // 2:
            last += 1
        best = max(best, _consistent(at[offset], length))
        if last > k + 1:
            best = max(best, _consistent([h for o in offsets[k:last] for h in at[o]], length))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Benchmark items that rows of ``docs`` (doc_id, text) hold, perhaps with other figures, names or units.

    ``benchmark`` has item_id and text. A row for each pair found: ``row`` and ``doc_id`` of
    the document, ``item_id``, ``windows`` and ``words`` of the item, ``matched`` and
    ``covered`` (those found with consistent values in the best occurrence) and ``changed``
    (whether values differ there). A pair is returned if covered is at least ``coverage``
    times words. Items of fewer than ``WINDOW_WORDS`` words are one window, looked up in longer
    texts too. Null and empty
    texts match nothing. The benchmark's windows are looked up in blocks of
    ``BLOCK_WINDOWS``, the most that is ever broadcast.
    """
    items = stored(benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"))
    asked = stored(template_windows(items, "item"))
    sizes = asked.groupBy("item").agg(F.countDistinct("at").alias("windows"), F.max(F.col("at") + F.col("length")).alias("words"))
    blocks = -(-asked.count() // BLOCK_WINDOWS)
    rows = numbered(docs, "text")
    found = None
    for k in range(blocks):
        block = asked.where(F.pmod("window", F.lit(blocks)) == k).select("window", "length").distinct().toPandas()
        known = np.sort(block["window"].to_numpy(np.int64).view(np.uint64))
        part = template_windows(rows, "row", known, sorted(map(int, block["length"].unique()))) if len(known) else None
        found = part if found is None else found.unionByName(part) if part is not None else found
    if found is None:
        found = template_windows(rows.limit(0), "row")
    hits = (found.drop("length")
            .join(asked.select("item", "window", F.col("at").alias("asked_at"), F.col("slots").alias("asked")), "window"))
    likely = (hits.groupBy("row", "item").agg(F.collect_list(F.struct("at", "asked_at", "slots", "asked")).alias("hits"))
              .join(sizes, "item")
              .where(F.size(F.array_distinct("hits.asked_at")) * WINDOW_WORDS >= coverage * F.col("words")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_occurrence(h.as_py(), w.as_py()) for h, w in zip(batch.column("hits"), batch.column("words"))]
            covered, matched, same = zip(*best) if best else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("row", "item", "windows", "words")], pa.array(matched, pa.int64()),
                 pa.array(covered, pa.int64()), pa.array([not s for s in same], pa.bool_())],
                names=["row", "item", "windows", "words", "matched", "covered", "changed"])

    pairs = (likely.select("row", "item", "windows", "words", "hits")
             .mapInArrow(run, "row long, item long, windows long, words int, matched long, covered long, changed boolean")
             .where(F.col("covered") >= coverage * F.col("words")))
    return (pairs.join(items.select("item", "item_id"), "item").join(numbered(docs, "doc_id"), "row")
            .select("row", "doc_id", "item_id", "windows", "matched", "words", "covered", "changed"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as they are.

    Items of fewer than ``least_words`` words, such as a lone figure, stand in many texts by
    chance, so no document goes for them; ``contaminated`` reports them.
    """
    return restrict(docs, contaminated(docs, benchmark).where(F.col("words") >= least_words), "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, a row for each document and item."""
    return contaminated(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet")).drop("row")
