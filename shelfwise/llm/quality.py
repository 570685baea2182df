"""Quality classifier: a byte-level convolutional network.

A text's bytes are looked up in a small learned table. Learned filters run over chunks of
bytes that overlap by two thirds and cover the whole text. Of each filter only its largest
response counts, and one logistic unit combines these into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import documents, id_remainder
from shelfwise.llm.words import slices
from shelfwise.session import ship_package

WIDTH, STRIDE = 12, 4
BLOCK_CHUNKS = 1 << 15


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk of padded texts, and the first chunk of each; the last chunk ends with the text."""
    last = np.diff(offsets) - WIDTH
    counts = -(-last // STRIDE) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    step = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(offsets[:-1], counts) + np.minimum(step * STRIDE, np.repeat(last, counts)), first[:-1]


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts shorter than a chunk filled up with zero bytes."""
    lengths = np.diff(offsets)
    if not (lengths < WIDTH).any():
        return data, offsets
    wide = np.concatenate([[0], np.cumsum(np.maximum(lengths, WIDTH))])
    out = np.zeros(wide[-1], np.uint8)
    out[np.repeat(wide[:-1] - offsets[:-1], lengths) + np.arange(len(data))] = data
    return out, wide


@dataclass
class ByteNetwork:
    """Parameters: a vector for each byte, the filters and their biases, the output weights and bias."""

    table: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        chunks = np.lib.stride_tricks.sliding_window_view(data, WIDTH)
        return np.concatenate([self.table[chunks[starts[k:k + BLOCK_CHUNKS]]].reshape(-1, self.filters.shape[0])
                               @ self.filters + self.bias for k in range(0, len(starts), BLOCK_CHUNKS)])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data, offsets = padded(data, offsets)
        starts, first = chunk_starts(offsets)
        pooled = np.maximum(np.maximum.reduceat(self.responses(data, starts), first, axis=0), 0)
        return 1 / (1 + np.exp(-np.clip(pooled.astype(np.float64) @ self.weights + self.offset, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, prior: float, filters: int = 24, width: int = 6, epochs: int = 12,
          batch: int = 32, rate: float = 0.004, seed: int = 1) -> ByteNetwork:
    """Fit the network by Adam on log loss; classes count alike while training, ``prior`` shifts the result."""
    rng = np.random.default_rng(seed)
    fit = ByteNetwork(rng.normal(0, 0.5, (256, width)).astype(np.float32),
                      rng.normal(0, 1 / np.sqrt(WIDTH * width), (WIDTH * width, filters)).astype(np.float32),
                      np.zeros(filters, np.float32), rng.normal(0, 0.1, filters).astype(np.float32), 0.0)
    share = labels.mean()
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    names = ("table", "filters", "bias", "weights", "offset")
    moments = {n: [np.zeros_like(getattr(fit, n)), np.zeros_like(getattr(fit, n))] for n in names}
    steps = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            data = np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8)
            data, offsets = padded(data, np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])]))
            starts, first = chunk_starts(offsets)
            responses = fit.responses(data, starts)
            ends = np.append(first[1:], len(starts))
            best = np.stack([a + responses[a:b].argmax(axis=0) for a, b in zip(first, ends)])
            top = np.take_along_axis(responses, best, axis=0)
            pooled = np.maximum(top, 0)
            chance = 1 / (1 + np.exp(-np.clip(pooled @ fit.weights + fit.offset, -30, 30)))
            error = ((chance - labels[chosen]) * weigh[chosen] / len(chosen)).astype(np.float32)
            down = error[:, None] * fit.weights * (top > 0)
            chunks = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[starts[best]]
            inputs = fit.table[chunks].reshape(*best.shape, -1)
            to_table = np.zeros_like(fit.table)
            np.add.at(to_table, chunks, (down[..., None] * fit.filters.T).reshape(*chunks.shape, width))
            slopes = {"table": to_table, "filters": np.einsum("df,dfi->if", down, inputs), "bias": down.sum(axis=0),
                      "weights": error @ pooled + 1e-4 * fit.weights, "offset": error.sum()}
            steps += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                moments[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
                change = rate * (1 - epoch / epochs) * (mean / (1 - 0.9 ** steps)) / (
                    np.sqrt(square / (1 - 0.99 ** steps)) + 1e-8)
                setattr(fit, name, getattr(fit, name) - change)
    fit.offset = float(fit.offset + np.log(prior / (1 - prior)))
    return fit


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500, seed: int = 1) -> ByteNetwork | None:
    """Network fitted on at most about ``per_class`` documents of either label, drawn by hash.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; rows with nulls are
    left out, and of contradicting ones the larger counts). Sampled texts are used whole, as they
    are when scored. None if a class has no document.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    limit = F.when(F.col("quality") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < limit * (1 << 30))
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sample = (docs.select("doc_id", body.alias("body")).join(F.broadcast(drawn), "doc_id")
              .select("doc_id", "quality", "body").collect())
    sample.sort(key=lambda r: (r["doc_id"], r["body"]))
    truth = np.array([r["quality"] for r in sample], np.float64)
    if not 0 < truth.sum() < len(truth):
        return None
    return train([bytes(r["body"]) for r in sample], truth, counts[1] / (counts[0] + counts[1]), seed=seed)


def score_quality(docs: DataFrame, network: ByteNetwork | None, threshold: float = 0.7) -> DataFrame:
    """``docs`` (with a column text) without text, with ``score`` (0 to 1) and ``predicted``.

    Whole texts are scored; null counts as empty, and empty texts have a score too. Without
    a network every score is 0.5.
    """
    ship_package(docs.sparkSession)
    others = [f for f in docs.schema if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["score double", "predicted int"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            for first, data, offsets in slices(batch.column(len(others))) if network else ():
                scores[first:first + len(offsets) - 1] = network.score(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*(f.name for f in others), "score", "predicted"])

    return docs.select(*[f.name for f in others], "text").mapInArrow(run, schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, base_dir)
    held_out = id_remainder(4) == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    network = learn_quality(docs.where(~held_out), labels.where(~held_out), 1500)
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
