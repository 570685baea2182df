"""Language-model scores: interpolated modified Kneser-Ney over runs of up to three words.

Spark first counts all words and numbers them, then counts triples of neighbouring words as
sorted numbers, which take a few bytes each when shuffled. What pairs and single words need
follows from the triples. The tables are cut into parts by the leading bits of a hash; each
part is a file of sorted hashes with exact counts in the shared folder. Scoring tasks map these
files into memory and look runs up by binary search, so a task holds no model of its own,
however large the corpus is.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrays import map_arrays, write_arrays
from shelfwise.llm.rows import documents, id_remainder
from shelfwise.llm.words import LOWER, Spans, mix, slices, word_spans
from shelfwise.session import new_work_path, ship_package

START, END = (mix(np.array([k], np.uint64))[0] for k in (1, 2))
HELD_TOKENS = 1 << 22
PART_BYTES = 1 << 25
WORD_BITS = 40  # word numbers stay below 2 ** 40
OPEN_FILES = 1 << 12
ROWS = "part int, kind string, packed binary, about string"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of START, all words (A-Z in lower case) and END of each text; and where each text begins."""
    starts, ends, rows = word_spans(data, offsets)
    n_rows = len(offsets) - 1
    counts = np.bincount(rows, minlength=n_rows)
    begins = np.concatenate([[0], np.cumsum(counts + 2)])
    out = np.full(begins[-1], END, np.uint64)
    out[begins[:-1]] = START
    out[np.arange(len(rows)) + 2 * rows + 1] = Spans(LOWER[data]).hash(starts, ends)
    return out, begins[:-1]


def longer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of runs of words, from the keys of their first words and of their last word."""
    return mix(left * np.uint64(3) + right)


def word_keys(numbers: np.ndarray) -> np.ndarray:
    return mix(numbers.astype(np.uint64) + np.uint64(1))


def _left(begins: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each text still has, from each of ``n`` tokens on."""
    ends = np.append(begins[1:], n)
    return np.repeat(ends, ends - begins) - np.arange(n)


def _part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The leading ``bits`` of each key."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _ranges(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each of the sorted ``parts`` and where it stands."""
    edges = np.flatnonzero(np.diff(parts, prepend=-1))
    for a, b in zip(edges, np.append(edges[1:], len(parts))):
        yield int(parts[a]), slice(a, b)


def pack(table: np.ndarray, ordered: int) -> bytes:
    """A table of 64-bit columns, compressed: the first ``ordered`` ones as steps, all byte by byte."""
    table = np.array(table, np.int64, order="C")
    steps = np.diff(table[:ordered], axis=1, prepend=0)
    table[:ordered] = (steps << 1) ^ (steps >> 63)
    planes = np.ascontiguousarray(table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1))
    return table.shape[1].to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, width: int, ordered: int) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * width * 8, "zstd", asbytes=True), np.uint8).reshape(width, 8, n)
    table = planes.transpose(0, 2, 1).copy().view(np.int64)[..., 0]
    steps = (table[:ordered] >> 1) & np.int64((1 << 63) - 1)
    table[:ordered] = np.cumsum(steps ^ -(table[:ordered] & 1), axis=1)
    return table


def _unpacked(column: pd.Series, width: int, ordered: int) -> np.ndarray:
    return np.concatenate([unpack(p, width, ordered) for p in column], axis=1)


def _rows(parts: np.ndarray, kind: str, table: np.ndarray, ordered: int) -> list[tuple]:
    """A row for each part with its columns of ``table``."""
    order = np.argsort(parts, kind="stable")
    return [(p, kind, pack(table[:, order[at]], ordered), "") for p, at in _ranges(parts[order])]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["part", "kind", "packed", "about"]).astype({"part": "int32"})


def distinct(columns: list[np.ndarray], times: np.ndarray | None = None) -> np.ndarray:
    """The distinct rows of ``columns`` of word numbers, in order, and below them the sum of their ``times`` (default: 1)."""
    keys, at = np.unique(columns[0], return_inverse=True)
    found = [keys]
    for column in columns[1:]:
        both, at = np.unique(at << WORD_BITS | column, return_inverse=True)
        found = [f[both >> WORD_BITS] for f in found] + [both & ((1 << WORD_BITS) - 1)]
    return np.stack([*found, np.bincount(at, times).astype(np.int64)])


def _followers(heads: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each run of ``values`` from one of ``heads`` on: their sum, and how many are 1, 2 and more."""
    return np.stack([np.add.reduceat(v.astype(np.int64), heads) for v in (values, values == 1, values == 2, values > 2)])


def _flushed(texts: DataFrame, flush: Callable[[np.ndarray], list[tuple]]) -> DataFrame:
    """The rows that ``flush`` makes of the tokens of many texts at a time; one START more follows the last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                held.append(tokens(data, offsets)[0])
                size += len(held[-1])
                if size >= HELD_TOKENS:
                    yield pa.RecordBatch.from_pandas(_frame(flush(np.append(np.concatenate(held), START))), preserve_index=False)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pandas(_frame(flush(np.append(np.concatenate(held), START))), preserve_index=False)

    return texts.select("text").mapInArrow(run, ROWS)


def write_keys(folder: str, keys: np.ndarray, rest: type) -> dict:
    """Write sorted ``keys``: their leading 32 bits, then as many more as ``rest`` holds."""
    more = (keys >> np.uint64(32 - 8 * np.dtype(rest).itemsize)).astype(rest)
    return {"keys": write_arrays(folder, (keys >> np.uint64(32)).astype(np.uint32), more), "length": len(keys)}


def write_columns(folder: str, columns: np.ndarray) -> list:
    """Write exact counts: a byte each, and those from 255 on in a list of their own."""
    flat = columns.ravel()
    large = np.flatnonzero(flat >= 255)
    return [write_arrays(folder, large, flat[large], np.minimum(flat, 255).astype(np.uint8)), len(large), *columns.shape]


@lru_cache(OPEN_FILES)
def _open(path: str, lengths: tuple[int, ...], *kinds: type) -> list[np.ndarray]:
    return map_arrays(path, list(lengths), *kinds)


def find_keys(about: dict, keys: np.ndarray, rest: type) -> np.ndarray:
    """The place of each of ``keys`` in a file of ``write_keys``; -1 for those it lacks."""
    n = about["length"]
    leading, more = _open(about["keys"], (n, n), np.uint32, rest)
    first = (keys >> np.uint64(32)).astype(np.uint32)
    second = (keys >> np.uint64(32 - 8 * np.dtype(rest).itemsize)).astype(rest)
    at, found = np.searchsorted(leading, first), np.full(len(keys), -1)
    open_ = np.flatnonzero(at < n)
    while len(open_):
        open_ = open_[leading[at[open_]] == first[open_]]
        hit = more[at[open_]] == second[open_]
        found[open_[hit]] = at[open_[hit]]
        open_ = open_[~hit]
        at[open_] += 1
        open_ = open_[at[open_] < n]
    return found


def read_columns(about: list, at: np.ndarray) -> np.ndarray:
    """The columns of a file of ``write_columns`` at places ``at``; 0 where that is -1."""
    path, n_large, width, n = about
    large, values, small = _open(path, (n_large, n_large, width * n), np.int64, np.int64, np.uint8)
    places = np.arange(width)[:, None] * n + at
    out = small[places].astype(np.int64)
    out[:, at < 0] = 0
    beyond = out == 255
    out[beyond] = values[np.searchsorted(large, places[beyond])]
    return out


def _times(values: np.ndarray) -> list[int]:
    """How many of ``values`` are 1, 2, 3 and 4, and how many there are above 0."""
    return [int((values == k).sum()) for k in (1, 2, 3, 4)] + [int((values > 0).sum())]


def discounts(times: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and from 3 on, from how often counts 1 to 4 occur."""
    n1, n2, n3, n4 = (max(n, 1) for n in times[:4])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0] + [min(max(d, 0.1), k - 0.05) for k, d in enumerate(found, 1)])


@dataclass
class RunModel:
    """Files of each part of the tables of words, pairs and triples, and the statistics of the whole corpus."""

    word_bits: int
    bits: int
    words: dict[int, dict]
    pairs: dict[int, dict]
    triples: dict[int, dict]
    times: list[list[int]]
    train_tokens: int
    vocabulary: int

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, by its hash; -1 for unknown ones."""
        known, back = np.unique(words, return_inverse=True)
        out = np.full(len(known), -1)
        for part, at in _ranges(_part_of(known, self.word_bits)):
            if part in self.words:
                place = find_keys(self.words[part], known[at], np.uint32)
                out[at] = np.where(place < 0, -1, place + self.words[part]["first"])
        return out[back]


def _about(part: int, kind: str, **about) -> tuple:
    return -1 - part, kind, b"", json.dumps(about)


def _finished(found: list) -> dict[str, dict[int, dict]]:
    out = {"words": {}, "pairs": {}, "triples": {}, "followers": {}}
    for r in found:
        out[r["kind"]][-1 - r["part"]] = json.loads(r["about"])
    return out


def _grouped(rows: DataFrame, bits: int, finish: Callable[[int, pd.DataFrame], list[tuple]]) -> DataFrame:
    """``finish`` applied to all rows of each part; rows about finished parts (below 0) stay."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        number = int(part["part"].iloc[0])
        return part if number < 0 else _frame(finish(number, part["packed"]))

    return rows.repartition(1 << bits, "part").groupBy("part").applyInPandas(run, ROWS)


def _number_words(texts: DataFrame, folder: str, bits: int) -> dict[int, dict]:
    """Write all distinct words with their counts; a word's number is its place among all of them."""
    def flush(words: np.ndarray) -> list[tuple]:
        keys, counts = np.unique(words[:-1], return_counts=True)
        return _rows(_part_of(keys, bits), "words", np.stack([keys.view(np.int64), counts]), 1)

    def finish(part: int, packed: pd.Series) -> list[tuple]:
        keys, counts = _unpacked(packed, 2, 1)
        keys, at = np.unique(keys.view(np.uint64), return_inverse=True)
        counts = np.bincount(at, counts).astype(np.int64)
        real = keys != START
        return [_about(part, "words", **write_keys(folder, keys, np.uint32), counts=write_columns(folder, counts[None]),
                       tokens=int(counts[real].sum()), vocabulary=int(real.sum()))]

    words = _finished(_grouped(_flushed(texts, flush), bits, finish).collect())["words"]
    first = 0
    for part in sorted(words):
        words[part]["first"] = first
        first += words[part]["length"]
    return words


def learn_model(texts: DataFrame, folder: str | None = None) -> RunModel:
    """Count ``texts`` (column text; null is empty) into tables under ``folder`` (default: the shared folder).

    Triples count by how often they occur, pairs and words by how many different words stand
    before them; pairs that begin a text by how often they occur.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = folder or new_work_path(spark, "language-model")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // PART_BYTES).bit_length()
    word_bits = max(0, bits - 3)
    words = _number_words(texts, folder, word_bits)
    model = RunModel(word_bits, bits, words, {}, {}, [[0] * 5] * 3, sum(w["tokens"] for w in words.values()),
                     sum(w["vocabulary"] for w in words.values()))
    firsts = {w["first"]: part for part, w in sorted(words.items())}

    def flush(hashes: np.ndarray) -> list[tuple]:
        numbers = model.numbers(hashes)
        # An END is followed by the next text's START, so every pair of a text begins a triple.
        inside = hashes[1:-1] != START
        runs = distinct([numbers[:-2][inside], numbers[1:-1][inside], numbers[2:][inside]])
        return _rows(_part_of(longer(word_keys(runs[0]), word_keys(runs[1])), bits), "triples", runs, 2)

    def finish_triples(part: int, packed: pd.Series) -> list[tuple]:
        start = model.numbers(np.array([START]))[0]
        a, b, c, n = _unpacked(packed, 4, 2)
        a, b, c, n = distinct([a, b, c], n)
        heads = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
        contexts, after = longer(word_keys(a[heads]), word_keys(b[heads])), _followers(heads, n)
        real = c != start
        keys = longer(np.repeat(contexts, np.diff(np.append(heads, len(a)))), word_keys(c))[real]
        order, by_key = np.argsort(contexts), np.argsort(keys)
        begins = np.stack([a[heads], b[heads], after[0]])[:, a[heads] == start]
        before = np.concatenate([distinct([b[real], c[real]]), begins], axis=1)
        return [*_rows(_part_of(longer(word_keys(before[0]), word_keys(before[1])), bits), "pairs", before, 2),
                _about(part, "triples", **write_keys(folder, keys[by_key], np.uint16), times=_times(n[real]),
                       counts=write_columns(folder, n[real][by_key][None])),
                _about(part, "followers", **write_keys(folder, contexts[order] << np.uint64(bits), np.uint16),
                       after=write_columns(folder, after[:, order]))]

    def finish_pairs(part: int, packed: pd.Series) -> list[tuple]:
        b, c, n = _unpacked(packed, 3, 2)
        b, c, n = distinct([b, c], n)
        # These are the pairs that begin triples in the same part, so both files have them in one order.
        order = np.argsort(longer(word_keys(b), word_keys(c)))
        heads = np.flatnonzero(np.diff(b, prepend=-1))
        after, before = np.zeros((6, len(heads)), np.int64), distinct([c])
        after[0], after[2:] = b[heads], _followers(heads, n)
        found = np.concatenate([after, np.pad(before, ((0, 4), (0, 0)))], axis=1)
        parts = np.array(list(firsts.values()))[np.searchsorted(list(firsts), found[0], "right") - 1]
        return [*_rows(parts, "words", found, 1),
                _about(part, "pairs", counts=write_columns(folder, n[order][None]), times=_times(n))]

    def finish_words(part: int, packed: pd.Series) -> list[tuple]:
        at, *columns = _unpacked(packed, 6, 1)
        table = np.stack([np.bincount(at - words[part]["first"], c, words[part]["length"]) for c in columns]).astype(np.int64)
        return [_about(part, "words", after=write_columns(folder, table), times=_times(table[0]))]

    triples = _grouped(_flushed(texts, flush), bits, finish_triples)
    found = _finished(_grouped(_grouped(triples, bits, finish_pairs), word_bits, finish_words).collect())
    model.words = {part: about | found["words"][part] for part, about in words.items()}
    model.pairs = {part: found["followers"][part] | about for part, about in found["pairs"].items()}
    model.triples = found["triples"]
    model.times = [[sum(a["times"][k] for a in table.values()) for k in range(5)] for table in (model.words, model.pairs, model.triples)]
    return model


def _look_up(table: dict[int, dict], parts: np.ndarray, keys: np.ndarray, columns: list[str], width: int) -> np.ndarray:
    """``columns`` of ``table`` for each of ``keys``, which lie in ``parts``; 0 for keys it lacks."""
    order = np.argsort(parts, kind="stable")
    out = np.zeros((width, len(keys)), np.int64)
    for part, at in _ranges(parts[order]):
        if part in table and table[part]["length"]:
            place = find_keys(table[part], keys[order[at]], np.uint16)
            out[:, order[at]] = np.concatenate([read_columns(table[part][c], place) for c in columns])
    return out


def log_chances(model: RunModel, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Of each text: tokens, known tokens, base score and score."""
    hashes, begins = tokens(data, offsets)
    left = _left(begins, len(hashes))
    level = lambda c: np.minimum(c, 3)
    numbers = model.numbers(hashes)
    known, back = np.unique(numbers, return_inverse=True)
    columns = np.zeros((6, len(known)), np.int64)
    for part, about in model.words.items():
        at = slice(*np.searchsorted(known, [about["first"], about["first"] + about["length"]]))
        place = known[at] - about["first"]
        columns[:, at] = np.concatenate([read_columns(about[c], place) for c in ("counts", "after")])
    count, value, *followers = columns[:, back]
    off = discounts(model.times[0])
    kinds = max(model.times[1][4], 1)
    n1, n2 = model.times[0][:2]
    spread = off[1:] @ [n1, n2, model.times[0][4] - n1 - n2] / kinds if model.times[1][4] else 1.0
    chance = np.maximum(value - off[level(value)], 0) / kinds + spread / (model.vocabulary + 1)
    single = word_keys(numbers)
    pairs = longer(single[:-1], single[1:])
    parts = _part_of(pairs, model.bits)
    for n in (2, 3):
        total, *seen = [f[:-1] for f in followers]
        if n == 2:
            value, *followers = _look_up(model.pairs, parts, pairs << np.uint64(model.bits), ["counts", "after"], 5)
        else:
            value, = _look_up(model.triples, parts[:-1], longer(pairs[:-1], single[2:]), ["counts"], 1)
        off, shorter, safe = discounts(model.times[n - 1]), chance[n - 1:], np.maximum(total, 1)
        better = (np.maximum(value - off[level(value)], 0) / safe
                  + np.minimum((off[1] * seen[0] + off[2] * seen[1] + off[3] * seen[2]) / safe, 1) * shorter)
        chance[n - 1:] = np.where((total > 0) & (left[:len(value)] >= n), better, shorter)
    score = np.log10(chance)
    base = np.log10((count + 1) / (model.train_tokens + model.vocabulary + 1))
    known = (count > 0).astype(np.int64)
    for column in (score, base, known):
        column[begins] = 0
    lengths = np.diff(np.append(begins, len(hashes))) - 1
    return [lengths, np.add.reduceat(known, begins), np.add.reduceat(base, begins), np.add.reduceat(score, begins)]


def score_texts(docs: DataFrame, model: RunModel) -> DataFrame:
    """``docs`` (with a column text) without text, with log10 probabilities of the whole texts.

    Adds n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (single words with one added to each count) and score (the model of runs). Null
    and empty texts are an end alone. A model of no texts gives every token the same chance.
    """
    ship_package(docs.sparkSession)
    others = [f for f in docs.schema if f.name != "text"]
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others]
                       + [f"{c} {'double' if 'score' in c else 'long'}" for c in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column(len(others))):
                n, known, base, score = log_chances(model, data, offsets)
                total = np.full(len(n), model.train_tokens)
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(first, len(n)) for c in batch.columns[:-1]], *map(pa.array, (n, known, total, base, score))],
                    names=[*(f.name for f in others), *added])

    return docs.select(*[f.name for f in others], "text").mapInArrow(run, schema)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = documents(spark, base_dir)
    held_out = id_remainder(7) == 2
    model = learn_model(docs.where(~held_out))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
