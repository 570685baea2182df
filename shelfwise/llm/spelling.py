"""Spelling variants in the vocabulary of a corpus, found in its sorted rotations.

A word is marked with a terminator and written in all its rotations. Two words that differ
by one replaced letter have a rotation each that ends with that letter and is equal before
it. If one word has a letter more than the other, its rotation without that last letter is
a whole rotation of the other. Every word therefore enters with its whole rotations and
with those that skip their last letter. Once these are sorted, near words stand together,
and one scan finds them. A group holds at most one word for each letter that can be
skipped and one whole rotation, so it stays small however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import stored

LETTERS = r"([A-Za-zÀ-ÿ]+)"
TERMINATOR = "\u0000"
WHOLE, SKIPS, SKIPS_FIRST = 0, 1, 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every run of letters of every text as a row (doc_id, word), with A-Z in lower case; null texts have none."""
    lower = F.translate(F.col(text), _UPPER, _UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 1)).alias("word"))


def _part(start: Column, size: Column) -> Column:
    return F.substring(F.col("word"), start, size)


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations (key) of ``words``: whole ones, and those that skip the letter they end with."""
    length = F.char_length("word")
    turned = words.select("word", "n", length.alias("length"), F.explode(F.sequence(F.lit(0), 2 * length)).alias("turn"))
    skips = F.col("turn") > F.col("length")
    at = F.when(skips, F.col("turn") - F.col("length") - 1).otherwise(F.col("turn"))
    split = turned.withColumns({"skips": skips, "at": at})
    key = F.concat(_part(F.col("at") + F.when(F.col("skips"), 2).otherwise(1), F.col("length")), F.lit(TERMINATOR),
                   F.when(F.col("at") > 0, _part(F.lit(1), F.col("at"))).otherwise(""))
    # A letter more in a run of equal ones can be skipped at each place of the run; the first one counts.
    first = (F.col("at") == 0) | (_part(F.col("at"), F.lit(1)) != _part(F.col("at") + 1, F.lit(1)))
    kind = F.when(~F.col("skips"), WHOLE).when(first, SKIPS_FIRST).otherwise(SKIPS)
    return split.select(key.alias("key"), "word", "n", kind.alias("kind"))


def _neighbours(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    """For each member of a group of two or more: its near words there, and the most frequent one."""
    sizes = np.diff(np.append(starts, len(rows)))
    group = np.repeat(np.arange(len(starts)), sizes)
    kind = rows.column("kind").to_numpy()
    whole = np.bincount(group, kind == WHOLE, len(starts))[group]
    near = np.where(kind == WHOLE, np.bincount(group, kind == SKIPS_FIRST, len(starts))[group],
                    sizes[group] - whole - 1 + whole * (kind == SKIPS_FIRST)).astype(np.int64)
    first = starts[group]
    best = np.where(np.arange(len(rows)) == first, first + 1, first)
    several = np.flatnonzero(sizes[group] > 1)
    best = pa.array(best[several])
    return pa.RecordBatch.from_arrays(
        [rows.column("word").take(pa.array(several)).combine_chunks(), pa.array(near[several]),
         rows.column("word").take(best).combine_chunks(), rows.column("n").take(best).combine_chunks()],
        names=["word", "near", "other", "other_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in rows sorted by key; the last group of a batch waits for the next one."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        key = held.column("key")
        new = pc.not_equal(key.slice(1), key.slice(0, len(key) - 1)).to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        if len(starts) > 1:
            yield _neighbours(held.slice(0, starts[-1]), starts[:-1])
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield _neighbours(held, np.zeros(1, np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (word, n; no word twice) that has near words: their number and the most frequent.

    Near words differ by exactly one inserted, deleted or replaced character. Returns word,
    n_near, near_word and near_n; equal counts go to the word first in code-point order.
    """
    by_key = _rotations(words).repartition("key").sortWithinPartitions("key", F.desc("n"), "word")
    found = by_key.mapInArrow(_scan, "word string, near bigint, other string, other_n bigint")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.n")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of every chain of ``forms`` (word, form) as (word, root); each round doubles the steps taken.

    A form is several times as frequent as its word, so chains have no circles and are short.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(further, "root", "left"))
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return links


def spelling_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings of words; ``occurrences`` has a row with column word for each time a word occurs.

    Words with fewer than ``least_letters`` letters or ``least_count`` occurrences, and null,
    are left out. A word's form is its most frequent near word (see ``near_words``), if that
    is at least ``ratio`` times as frequent. Returns a row for each word: word, form (or
    null), root (the last word when forms are followed; the word itself without one), n,
    n_near and form_n. An empty table gives an empty result.
    """
    words = stored(occurrences.where(F.char_length("word") >= least_letters).groupBy("word")
                   .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                     "n", "n_near", "form_n")
