"""Merkle manifest of a dataset: one digest for all its rows, and a proof for each row.

Rows are ranked within their group and the rank is written in digits of base ``fan_out``.
A block holds the rows that share all but the lowest ``LEVELS`` digits. Within a block one
digit after the other is grouped away: rows become the children of a node, nodes those of
the next one, nested as structs. The block's digest is a leaf of the next, much smaller
tree. On the way back the structs are unfolded again, and each child takes the digests of
its siblings along, so that rows get their proofs without a join of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.rows import stored
from shelfwise.operators.ranking import _PART as PART
from shelfwise.operators.ranking import range_parts

LEVELS = 3
STEP = "array<struct<before: string, after: string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so that no two rows are written alike."""
    def written(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` (group, ...) with place ``at`` (from 0) and ``size`` of the group; large groups span many tasks."""
    parts = range_parts(nodes, ["group", *order])
    counts = parts.groupBy("group", PART).agg(F.count("*").alias("in_part"))
    by_group = Window.partitionBy("group")
    before = F.sum("in_part").over(by_group.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("group", PART, F.coalesce(before, F.lit(0)).alias("before"),
                           F.sum("in_part").over(by_group).alias("size"))
    place = F.row_number().over(Window.partitionBy("group", PART).orderBy(*order))
    return parts.join(counts, ["group", PART]).withColumn("at", F.col("before") + place - 1).drop("before", PART)


def _nested(nodes: DataFrame, fan_out: int) -> DataFrame:
    """One row per block of ``nodes`` (group, size, at, digest, row): its digest and its nested children."""
    def digit(level: int) -> Column:
        return F.floor(F.col("at") / fan_out ** level) % fan_out

    digits = [f"digit_{level}" for level in range(LEVELS)]
    out = (nodes.withColumn("block", F.floor(F.col("at") / fan_out ** LEVELS)).repartition("group", "block")
           .select("group", "size", "block", *[digit(k).cast("int").alias(d) for k, d in enumerate(digits)],
                   "digest", F.col("row").alias("children")))
    for level in range(LEVELS):
        child = F.struct(F.col(digits[level]).alias("digit"), "digest", "children")
        out = (out.groupBy("group", "size", "block", *digits[level + 1:])
               .agg(F.array_sort(F.collect_list(child)).alias("children")))
        joined = F.sha2(F.array_join(F.col("children.digest"), ""), 256)
        out = out.withColumn("digest", F.when(F.col("size") > fan_out ** level, joined)
                             .otherwise(F.col("children")[0]["digest"]))
    return out


def _unfolded(blocks: DataFrame, fan_out: int, kept: list[str]) -> DataFrame:
    """The rows within ``blocks``, which have a ``proof`` each, with proofs of their own and the columns ``kept``."""
    out = blocks
    for level in reversed(range(LEVELS)):
        digests, count = F.col("children.digest"), F.size("children")

        def child(node: Column, at: Column) -> Column:
            step = F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                            F.array_join(F.slice(digests, at + 2, count), "").alias("after"))
            return F.struct(node["children"].alias("children"), node["digest"].alias("digest"), step.alias("step"))

        out = out.select("size", *kept, "proof", F.explode(F.transform("children", child)).alias("node")).select(
            "size", *kept, F.when(F.col("size") > fan_out ** level, F.concat(F.array("node.step"), "proof"))
            .otherwise(F.col("proof")).alias("proof"), "node.digest", "node.children")
    return out.select("children.*", "digest", "proof", *kept)


def _trees(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """Tables of nested blocks, each made of the blocks before it, until every group is one block."""
    tables = []
    while True:
        tables.append(stored(_nested(nodes, fan_out)))
        if tables[-1].where("block > 0").isEmpty():
            return tables
        nodes = tables[-1].select("group", F.ceil(F.col("size") / fan_out ** LEVELS).alias("size"),
                                  F.col("block").alias("at"), "digest", F.struct("group", "block").alias("row"))


def _proofs(tables: list[DataFrame], above: DataFrame, fan_out: int, kept: list[str]) -> DataFrame:
    """Rows of the first of ``tables`` with their proofs; ``above`` has each group's proof and columns ``kept``."""
    rows = _unfolded(tables[-1].join(above, "group"), fan_out, kept)
    for table in reversed(tables[:-1]):
        rows = _unfolded(table.join(rows.drop("digest"), ["group", "block"]), fan_out, kept)
    return rows


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str, fan_out: int = 8) -> DataFrame:
    """``rows`` with the digests ``subroot`` (of its group) and ``root`` (of all rows) and its ``proof``.

    Column ``leaf`` holds each row's digest (see ``record_digest``). In each group rows ascend
    by ``order``, null first, equal ones by ``leaf``. While more than one node remains, every
    ``fan_out`` consecutive ones become the SHA-256 of their digests; the last may have fewer.
    The groups' digests, in order of the group, null first, are joined in the same way. A
    proof is a list of steps from the row up to the root, each with the digests ``before`` and
    ``after`` the node; ``folded`` computes the root from it. ``rows`` should be narrow, as all columns
    are carried along; subroot, root and proof replace columns of those names. An empty table
    gives an empty result.
    """
    rows = rows.drop("subroot", "root", "proof")
    named = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = rows.select(named.alias("group"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    tables = _trees(_ranked(leaves, ["place", "digest"]), fan_out)
    tops = tables[-1].select(F.lit("").alias("group"), F.col("group").alias("place"), "digest",
                             F.struct("group", F.col("digest").alias("subroot")).alias("row"))
    top_tables = _trees(_ranked(tops, ["place"]), fan_out)
    start = top_tables[-1].select("group", F.col("digest").alias("root"), F.array().cast(STEP).alias("proof"))
    groups = _proofs(top_tables, start, fan_out, ["root"]).drop("digest")
    return _proofs(tables, groups, fan_out, ["subroot", "root"]).select(*rows.columns, "subroot", "root", "proof")


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that ``proof`` gives for a row whose digest is ``leaf``: the true one only for an unchanged row."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all digests of a proof, from the row up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
