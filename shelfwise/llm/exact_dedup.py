"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted
and numbered, so that equal blocks and only those share an integer name. Adjacent names
are then paired and the distinct pairs numbered in the same way, which halves the number
of names per document each time, until one name is left. Two documents are equal exactly
when they end in the same round with the same name; no checksum decides it.

The text crosses the network once, to number the distinct blocks after each task has
dropped its own repeats. Rows find their block's name by a 64-bit checksum; blocks that
differ but share one are told apart by their bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import WHITE_SPACE, documents, numbered, restrict, stored

EXACT_GROUPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def _blocks(docs: DataFrame, block_bytes: int, checksum_bits: int) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, " ")
    bodies = numbered(docs, "doc_id", F.encode(text, "UTF-8").alias("body"))
    count = F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1)).cast("int")
    cut = (bodies.withColumn("n", count)
           .select("row", "doc_id", "body", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")))
    block = F.substr("body", F.col("i") * block_bytes + 1, F.lit(block_bytes))
    return (cut.select("row", "doc_id", "n", "i", block.alias("block"),
                       F.when(F.col("i") == 0, F.sha2("body", 256)).alias("text_sha256"))
            .withColumn("checksum", F.shiftrightunsigned(F.xxhash64("block"), 64 - checksum_bits)))


def _numbers(df: DataFrame, *key: str) -> DataFrame:
    """The distinct ``key`` of ``df``, sorted within each partition and numbered in that order."""
    return (df.select(*key).distinct().sortWithinPartitions(*key)
            .withColumn("name", F.monotonically_increasing_id()))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    names = stored(_numbers(blocks, "checksum", "block").select("checksum", "name"))
    clashing = names.groupBy("checksum").agg(F.count("*").alias("blocks")).where("blocks > 1").select("checksum")
    narrow = blocks.drop("block")
    if clashing.isEmpty():
        return stored(narrow.join(names, "checksum").drop("checksum"))
    told_apart = blocks.join(clashing, "checksum", "left_semi")
    by_bytes = stored(_numbers(told_apart, "block").withColumn("name", -1 - F.col("name")))
    return stored(narrow.join(clashing, "checksum", "left_anti").join(names, "checksum").drop("checksum")
                  .unionByName(told_apart.join(by_bytes, "block").drop("block", "checksum")))


def exact_groups(docs: DataFrame, block_bytes: int = 8192, checksum_bits: int = 64) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal up to white space.

    A run of white space counts as one space, a null text as an empty one. Returns one row
    per input row: ``row`` (see ``numbered``), ``doc_id``, ``keep_id`` (smallest id of the
    group; null only if all its ids are), ``group_size``, ``kept`` (true for one row of each
    group, also where a row is repeated) and ``text_sha256`` of the normalised text.
    """
    state = _name_blocks(_blocks(docs, block_bytes, checksum_bits))
    heads = state.where("i = 0").select("row", "doc_id", "text_sha256")
    state, named, level = state.select("row", "n", "i", "name"), [], 0
    while True:
        named.append(state.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        longer = state.where("n > 1")
        if longer.isEmpty():
            break
        half = F.col("i") % 2
        pairs = (longer.groupBy("row", F.floor(F.col("i") / 2).cast("int").alias("i"))
                 .agg(F.ceil(F.first("n") / 2).cast("int").alias("n"),
                      F.max(F.when(half == 0, F.struct("name"))).getField("name").alias("left"),
                      F.max(F.when(half == 1, F.struct("name"))).getField("name").alias("right"),
                      F.count("*").alias("parts"))
                 .withColumn("right", F.coalesce("right", F.lit(0))))
        names = stored(_numbers(pairs, "left", "right", "parts"))
        state = stored(pairs.join(names, ["left", "right", "parts"]).select("row", "n", "i", "name"))
        level += 1
    identity = reduce(DataFrame.unionByName, named).join(heads, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = identity.groupBy("level", "name").agg(first.alias("first"), F.count("*").alias("group_size"))
    return (identity.join(groups, ["level", "name"])
            .select("row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, that with the smallest id; all columns stay."""
    return restrict(docs, exact_groups(docs).where("kept"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_groups(documents(spark, base_dir)).drop("row")
