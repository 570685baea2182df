"""Mixing sources to target weights.

Every source gets a share of the budget by its weight, but at most a given number of
passes over its documents; what it cannot take goes to the others by weight. Within a
source, documents stand in the order of a hash-random key. That order is cut into key
ranges; sums per range give each range its offset, and a running sum within the range
gives each document its exact place. Documents up to the budget are taken; a budget
above the source's size takes all of them and starts again from the front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.rows import WORD, documents, keyed, numbered

RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), one row each.

    Sources in code-point order, null last, weigh ``weights``, repeating. A target is the
    smaller of ``passes`` times the size and the weight times a level common to all
    sources; the level is where the targets add up to ``share`` times all sizes. Sources
    reach their limit in the order of limit per weight, so the level follows from running
    sums in that order.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    limited = (sizes.withColumn("weight", F.element_at(cycle, (place - 1) % len(weights) + 1))
               .withColumn("most", F.col("source_size") * float(passes)))
    order = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = limited.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(reached * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                seed: int = 1) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source) enters the mix.

    Returns one row per input row: ``row``, ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``taken`` (copies times size) and ``copies`` (0 to
    ``passes``). A document is taken if more than half of it lies before the cut, so a source
    misses its target by at most half a document. Null sources form a source of their own;
    documents without words, and sources of such, are taken once. Reruns agree.
    """
    key = F.xxhash64("doc_id", "size", F.xxhash64("text"), F.lit(seed))
    keyed = (numbered(docs, "doc_id", "text", "source").withColumn("size", word_count(F.col("text")))
             .withColumn("key", key).drop("text")
             .withColumn("range", F.pmod(F.shiftrightunsigned("key", 48), F.lit(RANGES)).cast("int")))
    by_range = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, passes)
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    offsets = (by_range.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
               .withColumnRenamed("source", "its_source").withColumnRenamed("range", "its_range")
               .join(targets, F.col("its_source").eqNullSafe(F.col("source"))).drop("source"))
    within = (W.partitionBy("source", "range").orderBy("key", "doc_id", "row")
              .rowsBetween(W.unboundedPreceding, W.currentRow))
    placed = (keyed.withColumn("upto", F.sum("size").over(within))
              .join(offsets, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("range") == F.col("its_range"))))
    middle = F.col("offset") + F.col("upto") - F.col("size") / 2
    rounds = F.floor(F.col("target") / F.col("source_size"))
    copies = rounds + (middle < F.col("target") - rounds * F.col("source_size")).cast("int")
    return (placed.withColumn("copies", F.when((F.col("size") == 0) | (F.col("source_size") == 0), 1)
                              .otherwise(F.least(copies, F.lit(passes))).cast("int"))
            .select("row", "doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """``docs`` as the mix takes them: a row for each copy, numbered from 0 in ``epoch`` (replaced if there is one)."""
    taken = mix_sources(docs, **how).where("copies > 0").select(F.col("row").alias("__row"), F.col("copies").alias("__copies"))
    every = keyed(docs, "__row", "*").join(taken, "__row")
    return (every.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
            .drop("__row", "__copies"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document."""
    return mix_sources(documents(spark, base_dir)).drop("row")
