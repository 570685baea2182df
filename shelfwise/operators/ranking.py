"""Exact in-group ranks that stay parallel when one group or one value holds a large share of rows.

A plain ``Window.partitionBy(group).orderBy(x)`` sorts every row of a group in one task,
so a single hot group (for example one shared import account) serialises the job. Here
rows are range-partitioned by group and all order columns together, which samples the keys
and so cuts hot groups and long tails of equal counts into even parts. Rows with equal keys
share a part, so a row's rank is its rank inside the part plus the sizes of its group's
earlier parts. The parts are checkpointed, since a second range partitioning of the same
rows may cut them elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_dir

RANK = "_rank"
GROUP_SIZE = "_n"
_PART = "_rk_part"
_OFFSET = "_rk_offset"


def range_parts(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` cut into even ranges of ``keys``, with the number of each row's range."""
    shared_dir(df.sparkSession)
    return df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()).checkpoint()


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Add ``_rank`` (rows of the group strictly before this one in ascending order) and ``_n``."""
    placed = range_parts(df, [*group_cols, *order_cols])
    counts = placed.groupBy(*group_cols, _PART).agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, _PART,
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias(_OFFSET),
        F.sum("_cnt").over(by_group).alias(GROUP_SIZE),
    )
    inner = Window.partitionBy(*group_cols, _PART).orderBy(*order_cols)
    return (
        placed.join(offsets, [*group_cols, _PART])
        .withColumn(RANK, (F.rank().over(inner) - 1 + F.col(_OFFSET)).cast("long"))
        .drop(_PART, _OFFSET)
    )
