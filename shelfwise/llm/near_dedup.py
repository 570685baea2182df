"""Near duplicates by an exact Jaccard join on word shingles.

Shingles are ordered from rare to frequent, by a table of counters over all documents. Two
documents that are similar enough share shingles among the first few of each, its prefix.
Where the shingles of a prefix are frequent, and so promise many candidates, the prefix is
lengthened, and correspondingly more of it must be shared before two texts are compared.

How much of a prefix counts depends on the size of the partner: two large sets must share
more than a large and a small one. So copies with many edits of their own, whose prefixes
hold little else than these rare edits, do not meet each other.

Documents with the same set of shingles are joined as one. Large groups of near copies are
not compared pair by pair: first, all documents that share a shingle are compared with one
of them, and what hangs together after that only meets other groups. That one is the
document whose shingles are the most common: of many edited copies, the least edited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.counters import STEPS, Counters, count_keys
from shelfwise.llm.rows import documents, numbered, restrict, stored
from shelfwise.llm.words import LOWER, Spans, mix, shingles, slices, word_spans
from shelfwise.session import ship_package

SLOT_BYTES = 64  # one counter for so many bytes of text


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingles ordered by row, number of each row) of the slices of ``texts``."""
    for first, data, offsets in slices(texts):
        starts, ends, rows = word_spans(data, offsets)
        n_rows = len(offsets) - 1
        if not len(starts):
            yield first, np.zeros(0, np.uint64), np.zeros(n_rows, np.int64)
            continue
        hashes, rows = shingles(Spans(LOWER[data]).hash(starts, ends), rows, n_rows, words)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
        yield first, hashes[new], np.bincount(rows[new], minlength=n_rows)


def shingle_counters(rows: DataFrame, words: int) -> Counters:
    """In how many of ``rows`` each shingle occurs, about."""
    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, hashes, _ in shingle_sets(batch.column(0), words):
            yield hashes

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return count_keys(rows.select("text"), keys, size // SLOT_BYTES)


def texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of those ``rows`` (row, text) that are ``wanted`` (row).

    A table in which the wanted rows are marked by hash first sorts out most others where
    they are read, so that few texts are shuffled for the join.
    """
    def hashed(batch: pa.RecordBatch) -> np.ndarray:
        return mix(batch.column(0).to_numpy().astype(np.uint64) + np.uint64(1))

    marks = count_keys(wanted, lambda batch: iter([hashed(batch)]), 16 * wanted.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marks.find(hashed(batch)) > 0))

    return rows.select("row", "text").mapInArrow(run, "row long, text string").join(wanted, "row", "left_semi")


def _prefixes(hashes: np.ndarray, sizes: np.ndarray, codes: np.ndarray, percent: int, effort: float) -> tuple[list, list, list]:
    """Prefix, number of shingles that must be shared at least, and how common all are, of each set.

    To share one shingle more, a prefix must be one longer. Each of its shingles costs as many
    rows as documents have it, and the more must be shared, the fewer of these rows lead to a
    comparison, which costs ``effort`` rows. The cheapest length is taken.
    """
    prefixes, least, common = [], [], []
    for end, n in zip(np.cumsum(sizes), sizes.tolist()):
        own, code = hashes[end - n:end], codes[end - n:end]
        order = np.lexsort((own, code))
        required, alike = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
        shared = 1
        if n:
            rows = np.cumsum(np.exp2(code[order] / STEPS) - 1)[n - alike:]
            shared = 1 + int(np.argmin(rows[:required] * (1 + effort / np.arange(1, min(len(rows), required) + 1))))
        prefixes.append(own[order[:n - required + shared]].view(np.int64))
        least.append(shared)
        common.append(float(code.mean()) if n else 0.0)
    return prefixes, least, common


def profiles(rows: DataFrame, words: int, percent: int, counters: Counters, effort: float) -> DataFrame:
    """Of each of ``rows``: row, size of its set, two checksums of the set, its prefix, the share required, how common its shingles are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, sizes in shingle_sets(batch.column(1), words):
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
                        for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
                ends = np.cumsum(sizes)
                prefixes, extensions, common = _prefixes(hashes, sizes, counters.find(hashes), percent, effort)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]), pa.int32()),
                    pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int32()),
                     *[pa.array((s[ends] - s[ends - sizes]).view(np.int64)) for s in sums],
                     lists, pa.array(extensions, pa.int32()), pa.array(common, pa.float64())],
                    names=["row", "n", "sum_a", "sum_b", "prefix", "least", "common"])

    return rows.select("row", "text").mapInArrow(
        run, "row long, n int, sum_a long, sum_b long, prefix array<long>, least int, common double")


def linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough, by comparing them whole."""
    both = (pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> list[np.ndarray]:
            return [part for _, hashes, sizes in shingle_sets(column, words)
                    for part in np.split(hashes, np.cumsum(sizes)[:-1])]

        for batch in batches:
            for at in range(0, len(batch), 64):
                some = batch.slice(at, 64)
                keep = []
                for x, y in zip(sets(some.column(2)), sets(some.column(3))):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield some.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, effort: float = 8.0) -> DataFrame:
    """Groups of near duplicates among the rows of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``words`` words, A-Z in lower case; a text
    with fewer words is one run. Two documents link if at least ``percent`` of their union
    is shared, and groups are what links connect. ``effort`` is what comparing two texts
    costs, in rows of a join; it changes the length of prefixes, not the result. Returns one
    row per input row: ``row``, ``doc_id``, ``n_shingles``, ``component`` (smallest row of
    the group) and ``component_id`` (its smallest doc_id). Texts without words link with nothing.
    """
    ship_package(docs.sparkSession)
    rows = numbered(docs, "text")
    profiled = profiles(rows, words, percent, shingle_counters(rows, words), effort)
    sets = stored(profiled)
    about = stored(sets.where("n > 0").groupBy("sum_a", "sum_b")
                   .agg(F.min("row").alias("row"), *[F.first(c).alias(c) for c in ("n", "least", "common", "prefix")]))

    # Two sets must share the more, the larger both are, so a shingle far back in a prefix only counts for
    # partners up to some size: "most" is the largest sum of both sizes for which it does.
    tokens = (about.select("row", "n", "least", F.posexplode("prefix").alias("at", "token"))
              .withColumn("most", F.expr(f"cast({100 + percent}L * (n + least - 1 - at) div {percent} as int)")).drop("at"))
    # The smaller set of a pair has its shingle early enough for partners of its own size. A pair needs the smaller
    # "least" of its two sets, so a set is left out only if it misses the smallest among all it meets.
    twice = (tokens.groupBy("token").agg(F.count("*").alias("times"), F.min("least").alias("lowest"), F.max(F.col("most") >= 2 * F.col("n")).alias("early"))
             .where("times > 1 and early").select("token", "lowest"))
    shared = stored(tokens.join(twice, "token"))
    able = shared.groupBy("row").agg((F.count("*") >= F.min("lowest")).alias("able")).where("able").select("row")
    central = able.join(about.select("row", "common"), "row")
    open_rows = stored(shared.drop("lowest").join(central, "row").withColumn("component", F.col("row")))
    texts = stored(texts_of(rows, open_rows.select("row").distinct()))

    def compare(left: DataFrame, right: DataFrame, apart: str) -> DataFrame:
        """Links between the rows of ``left`` (l) and ``right`` (r) that share enough of their prefixes."""
        met = (left.alias("l").join(right.alias("r"), F.expr(
            f"l.token = r.token and l.component <> r.component and {apart} and l.n + r.n <= least(l.most, r.most) "
            f"and 100L * least(l.n, r.n) >= {percent}L * greatest(l.n, r.n)"))
            .groupBy(F.col("l.row").alias("a"), F.col("r.row").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("l.least", "r.least")).alias("needed")))
        return stored(linked(met.where("shared >= needed").select("a", "b"), texts, words, percent))

    hubs = (open_rows.groupBy("token")
            .agg(F.max_by(F.struct("row", "component", "n", "most", "least"), F.struct("common", "row")).alias("hub"))
            .select("token", "hub.*"))
    links = compare(open_rows, hubs, "true")
    placed = (open_rows.drop("component").join(components(links).withColumnRenamed("node", "row"), "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    undecided = (placed.groupBy("token").agg((F.min("component") < F.max("component")).alias("open"))
                 .where("open").select("token"))
    open_rows = stored(placed.join(undecided, "token"))
    across = compare(open_rows.where("most >= 2 * n"), open_rows, "(l.n < r.n or l.n = r.n and l.row < r.row)")
    groups = components(links.unionByName(across))

    by_class = (about.select("sum_a", "sum_b", F.col("row").alias("node")).join(groups, "node", "left")
                .select("sum_a", "sum_b", F.coalesce("component", "node").alias("component")))
    found = (numbered(docs, "doc_id").join(sets.select("row", F.col("n").alias("n_shingles"), "sum_a", "sum_b"), "row")
             .join(by_class, ["sum_a", "sum_b"], "left")
             .withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("row")))
             .select("row", "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component"))
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component").select("row", "doc_id", "n_shingles", "component", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the first in the order of the rows."""
    return restrict(docs, near_groups(docs, words, percent).where("row = component"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85 % of their four-word runs."""
    return near_groups(documents(spark, base_dir), words=4, percent=85).drop("row", "component")
