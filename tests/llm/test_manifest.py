"""Merkle manifests against a plain tree, with invented rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.manifest import folded, merkle_manifest, proof_digest, record_digest

SCHEMA = "doc_id long, lang string, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fan_out):
    """The root, and the siblings of every leaf from the bottom up."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = place - place % fan_out
            proofs[i] += [d for j, d in enumerate(leaves[run:run + fan_out], run) if j != place]
        leaves = [sha(*leaves[k:k + fan_out]) for k in range(0, len(leaves), fan_out)]
        at = [place // fan_out for place in at]
    return leaves[0], proofs


def plain(rows, fan_out):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots, below = [], {}
    for g in order:
        members = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, written(*r[:3])))
        subroot, proofs = tree([written(*r[:3]) for r in members], fan_out)
        subroots.append(subroot)
        below[g] = [(r[0], subroot, p) for r, p in zip(members, proofs)]
    root, above = tree(subroots, fan_out)
    return sorted((str(i), s, root, sha(*p, *above[k])) for k, g in enumerate(order) for i, s, p in below[g])


@pytest.fixture(scope="module")
def rows():
    texts = ["", None, "é" * 9, "a b"]
    out = [(i * 7 % 1000, lang, texts[i % 4], "an input column") for lang, n in
           (("aa", 700), (None, 64), ("b", 1), ("é", 9), ("c", 8), ("d", 65)) for i in range(n)]
    return out + [out[3], (None, "aa", None, None), (None, "b", "x", None)]


@pytest.mark.parametrize("fan_out", [2, 8])
def test_proofs_match_a_plain_tree(spark, rows, fan_out):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", record_digest("doc_id", "lang", "text"))
    got = merkle_manifest(docs, "lang", "doc_id", "leaf", fan_out).withColumn("again", folded("leaf")).checkpoint()
    assert got.columns == ["doc_id", "lang", "text", "leaf", "subroot", "root", "proof", "again"]
    assert got.where("again != root").count() == 0
    assert got.where(folded(F.sha2("leaf", 256)) == F.col("root")).count() == 0
    seen = sorted((str(r[0]), *r[1:]) for r in got.select("doc_id", "subroot", "root", proof_digest()).collect())
    assert seen == plain(rows, fan_out)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "x", None)], SCHEMA).withColumn("leaf", record_digest("text"))
    row = merkle_manifest(one, "lang", "doc_id", "leaf").first()
    assert row.root == row.subroot == row.leaf == written("x") and row.proof == []
    assert merkle_manifest(one.where("false"), "lang", "doc_id", "leaf").collect() == []
