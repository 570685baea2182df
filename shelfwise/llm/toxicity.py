"""Toxicity: boosted trees over a few dense features of a text, calibrated to a probability.

A lexicon is learned first: words, and beginnings of words, that labelled toxic texts use
clearly more often than the others, in whatever language. The features tell how dense such words are in the whole text
and in its densest passage, how near to words of address they stand, how many are disguised
by digits or signs, and how much of the text is capitals or exclamation marks. Isotonic
regression on texts that the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import documents, id_remainder, stored
from shelfwise.llm.words import LOWER, Spans, slices, word_spans
from shelfwise.session import ship_package

# Words that address a reader, in English, German, French and Spanish.
ADDRESS = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre "
           "vos tú ti usted ustedes vosotros vuestro").split()
# Signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l"}
BEGINNINGS = (4, 5, 6, 7)  # characters of a longer word that are listed too, written with a star after them
PASSAGE, NEARBY, FOLDS, EVERY = 50, 5, 4, 4
STAR = np.uint64(0x2A)

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[128:] = True
for first, last in ("09", "az", "AZ"):
    WORD_BYTE[ord(first):ord(last) + 1] = True
UNDISGUISED = LOWER.copy()
UNDISGUISED[[ord(sign) for sign in DISGUISES]] = [ord(letter) for letter in DISGUISES.values()]
# The same words for Spark: from the first to the last letter or digit of a run without white space.
WORD = r"([0-9a-z\x{80}-\x{10FFFF}](?:[^\x20\x09-\x0D]*[0-9a-z\x{80}-\x{10FFFF}])?)"


def hashes(words: list[str]) -> np.ndarray:
    """Hashes of ``words``; a beginning has that of its letters, marked."""
    plain = [w.rstrip("*").encode() for w in words]
    ends = np.cumsum([0] + [len(w) for w in plain])
    marks = np.array([w.endswith("*") for w in words], bool) * STAR
    return Spans(np.frombuffer(b"".join(plain), np.uint8)).hash(ends[:-1], ends[1:]) ^ marks


@dataclass
class Lexicon:
    """Words with their weights: one column for each fold, learned without it, and the last one learned from all."""

    words: list[str]
    weights: np.ndarray

    def __post_init__(self):
        keys = hashes(self.words)
        order = np.argsort(keys)
        self.keys, self.sorted_weights = keys[order], self.weights[order]
        self.address = np.sort(hashes(ADDRESS))

    def look_up(self, keys: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """The weight of every word hash; 0 for a word that is not listed."""
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.sorted_weights[at, folds], 0.0)

    def features(self, data: np.ndarray, offsets: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """One line of features for each text of a slice; texts without words have zeros."""
        n, index = len(offsets) - 1, np.arange(len(data))
        starts, ends, rows = word_spans(data, offsets)
        following = np.minimum.accumulate(np.where(WORD_BYTE[data], index, len(data))[::-1])[::-1]
        preceding = np.maximum.accumulate(np.where(WORD_BYTE[data], index, -1))
        starts, ends = following[starts], preceding[ends - 1] + 1
        real = starts < ends
        starts, ends, rows = starts[real], ends[real], rows[real]
        spans, letters = Spans(LOWER[data]), np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        lower, at = spans.hash(starts, ends), np.searchsorted(letters, starts)
        shown = self.look_up(lower, folds[rows])
        for size in BEGINNINGS:
            cut = letters[np.minimum(at + size, len(letters) - 1)]
            longer = np.flatnonzero(cut < ends)
            weight = self.look_up(spans.hash(starts[longer], cut[longer]) ^ STAR, folds[rows[longer]])
            shown[longer] = np.maximum(shown[longer], weight)
        hidden = np.where(shown == 0, self.look_up(Spans(UNDISGUISED[data]).hash(starts, ends), folds[rows]), 0.0)
        weight = shown + hidden

        first = np.searchsorted(rows, np.arange(n))[rows] if len(rows) else rows
        place = np.arange(len(rows))
        total = np.concatenate([[0], np.cumsum(weight)])
        passage = total[1:] - total[np.maximum(place + 1 - PASSAGE, first)]
        addressed = np.concatenate([[0], np.cumsum(np.isin(lower, self.address))])
        last = np.searchsorted(rows, np.arange(n), "right")[rows] if len(rows) else rows
        near = addressed[np.minimum(place + NEARBY + 1, last)] > addressed[np.maximum(place - NEARBY, first)]

        def by_byte(true: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(true)])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        def by_word(value: np.ndarray) -> np.ndarray:
            return np.bincount(rows, value, n)

        densest = np.zeros(n)
        np.maximum.at(densest, rows, passage)
        capital = (data >= ord("A")) & (data <= ord("Z"))
        signs = np.concatenate([[0], np.cumsum(~WORD_BYTE[data])])
        capitals = np.concatenate([[0], np.cumsum(capital)])
        long = ends - starts
        words, letters = np.maximum(by_word(np.ones(len(rows))), 1), np.maximum(by_byte(WORD_BYTE[data]), 1)
        return np.stack([
            np.log1p(np.diff(offsets)), by_word(weight) / words, np.log1p(by_word(weight)), np.log1p(densest),
            np.log1p(by_word(weight * near)), by_word(hidden > 0) / words, by_word(signs[ends] > signs[starts]) / words,
            by_byte(capital) / letters, by_word((capitals[ends] - capitals[starts] == long) & (long > 2)) / words,
            by_byte(data == ord("!")) / words, by_byte(data == ord("?")) / words], axis=1)


def text_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` (text, fold and others) with an array ``features`` in place of text and fold; texts are read whole."""
    ship_package(docs.sparkSession)
    others = [f for f in docs.schema if f.name not in ("text", "fold")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["features array<double>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column(len(others)).to_numpy()
            lines = [lexicon.features(data, offsets, folds[at:at + len(offsets) - 1])
                     for at, data, offsets in slices(batch.column(len(others) + 1))]
            values = np.concatenate(lines) if lines else np.zeros((0, 1))
            ends = pa.array(np.arange(len(batch) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                names=[*(f.name for f in others), "features"])

    return docs.select(*[F.col(f"`{f.name}`") for f in others], "fold", "text").mapInArrow(run, schema)


def learn_lexicon(sample: DataFrame, most_words: int = 5_000) -> Lexicon:
    """Words that toxic texts of ``sample`` (text, toxic, fold) use clearly more often than others.

    A word counts once for each word that follows it, so that copied passages don't add up.
    Its weight is the lower end of a 90 % interval for the logarithm of how many times as
    often toxic texts use it. Of words with a weight of at least 1, the ``most_words`` heaviest stay.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate("text", letters, letters.lower()), F.lit(WORD), 1)

    def entries(word, following):
        starts = [F.when(F.char_length(word) > size, F.concat(F.left(word, F.lit(size)), F.lit("*"))) for size in BEGINNINGS]
        return F.transform(F.array_compact(F.array(word, *starts)),
                           lambda entry: F.struct(entry.alias("word"), following.alias("following")))

    pairs = F.flatten(F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), entries))
    cells = [f"n{toxic}{fold}" for toxic in (0, 1) for fold in range(FOLDS)]
    counts = stored(sample.select("toxic", "fold", words.alias("words")).select("toxic", "fold", F.explode(pairs).alias("pair"))
                    .groupBy("pair.word", "pair.following", "toxic").agg(F.min("fold").alias("fold"))
                    .withColumn("cell", F.concat(F.lit("n"), "toxic", "fold"))
                    .groupBy("word").agg(*[F.count(F.when(F.col("cell") == cell, 1)).alias(cell) for cell in cells]))
    totals = counts.agg(*[F.coalesce(F.sum(cell), F.lit(0)).alias(cell) for cell in cells]).first()

    def weight(left_out: int | None):
        used = [fold for fold in range(FOLDS) if fold != left_out]
        said = [sum((F.col(f"n{kind}{fold}") for fold in used), F.lit(0.5)) for kind in (0, 1)]
        words = [sum(totals[f"n{kind}{fold}"] for fold in used) + 1.0 for kind in (0, 1)]
        low = F.log(said[1] / words[1]) - F.log(said[0] / words[0]) - 1.645 * F.sqrt(1 / said[0] + 1 / said[1])
        return F.when((low >= 1) & (said[1] > 2), low).otherwise(0.0)

    found = (counts.select("word", F.array(*map(weight, range(FOLDS)), weight(None)).alias("weights"))
             .where(F.col("weights")[EVERY] > 0).orderBy(F.col("weights")[EVERY].desc(), "word").limit(most_words).collect())
    return Lexicon([r.word for r in found], np.array([r.weights for r in found]).reshape(-1, FOLDS + 1))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _judged(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    judged = trees.transform(features.withColumn("features", array_to_vector("features")))
    return judged.withColumn("chance", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4_000, trees: int = 20, depth: int = 4,
                   seed: int = 1) -> ToxicityModel | None:
    """Model learned from at most about ``per_class`` whole texts of either label, drawn by hash.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows with nulls are left
    out, and of contradicting ones the larger counts). A text's features while training come
    from a lexicon learned without its quarter of the sample, and one quarter is left to the
    calibration. None if a class has no document.
    """
    labels = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .select(F.col("doc_id").alias("id"), "toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    rate = F.when(F.col("toxic") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    drawn = labels.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < rate * (1 << 30)).select(
        "id", "toxic", (1 / rate).alias("weight"), F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(FOLDS)).cast("int").alias("fold"))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("id"))
                    .select("toxic", "weight", "fold", F.col("fold").alias("part"), F.coalesce("text", F.lit("")).alias("text")))
    parts = {(r.toxic, r.part == 0) for r in sample.select("toxic", "part").distinct().collect()}
    if len({toxic for toxic, _ in parts}) < 2:
        return None
    lexicon = learn_lexicon(sample)
    lines = stored(text_features(sample, lexicon))
    apart = len(parts) == 4  # else the sample is too small to leave a part out
    fit = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed).fit(
        lines.where("part > 0" if apart else "true").withColumn("features", array_to_vector("features")))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", weightCol="weight").fit(
        _judged(lines.where("part = 0" if apart else "true"), fit))
    return ToxicityModel(lexicon, fit, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """``docs`` (with a column text) without text, with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; null counts as empty, and empty texts have a score too. Without
    a model every score is 0. Columns named score or predicted are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row") if kept else F.struct(F.lit(0)).alias("row")
    if model is None:
        scored = docs.select(row, F.lit(0.0).alias("score"))
    else:
        lines = text_features(docs.select(row, F.lit(EVERY).alias("fold"), "text"), model.lexicon)
        scored = model.calibration.setPredictionCol("score").transform(_judged(lines, model.trees))
    return scored.select("row.*" if kept else "row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"),
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, base_dir)
    held_out = id_remainder(4) == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
