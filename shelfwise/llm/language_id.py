"""Language identification by compression.

For each language a piece of its text serves as a raw-content dictionary for zstandard. A
text compresses best with the dictionary of its own language, since that holds the words
it repeats. Case is ignored, and long texts are compressed in pieces, so that the
dictionary counts throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import documents, id_remainder
from shelfwise.session import ship_package

UNKNOWN = "und"
PIECE_BYTES = 4096
# With one of four languages left out of the dictionaries, 4 to 12 % of its texts had a larger margin; of texts
# from 200 characters on in a learned language, nearly 99 % or more had.
NARROW = 0.02
RESULT = "lang_pred string, score double, margin double, accepted boolean"


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = 131_072, passage_chars: int = 300,
                       seed: int = 1) -> dict[str, bytes]:
    """Dictionary text for each ``lang`` of ``labelled`` (text, lang).

    A bounded sample: of each language about twice as many documents as fill
    ``dictionary_bytes`` with passages of ``passage_chars`` are drawn by hash, and as many
    as fit are used. A passage begins anywhere in its text, also by hash. Rows with a null language or a text without letters teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    wanted = 2 * dictionary_bytes // passage_chars
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30))
    below = F.create_map(*[x for lang, n in counts.items()
                           for x in (F.lit(lang), F.lit(int((1 << 30) * min(1.0, wanted / n)) + 1))])
    places = F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    begin = (1 + F.pmod(F.xxhash64("text", F.lit(seed + 1)), places)).cast("int")
    drawn = (usable.where(draw < below[F.col("lang")])
             .select("lang", draw.alias("draw"), F.substring("text", begin, F.lit(passage_chars)).alias("passage")).distinct())
    texts: dict[str, bytes] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r["lang"], r["draw"], r["passage"])):
        held = texts.get(row["lang"], b"")
        if len(held) < dictionary_bytes:
            texts[row["lang"]] = held + row["passage"].lower().encode("utf-8", "replace") + b"\n"
    return {lang: text[:dictionary_bytes] for lang, text in texts.items()}


def classify(texts: list[str | None], compressors: list[tuple[str, object]], narrow: float) -> list[tuple]:
    """(language, score, margin, accepted) of each text; the text is known to hold a letter if not None."""
    import math

    found = []
    for text in texts:
        if text is None or not compressors:
            found.append((UNKNOWN, 0.0, 0.0, False))
            continue
        body = text.lower().encode("utf-8", "replace")
        pieces = [body[i:i + PIECE_BYTES] for i in range(0, len(body), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
        best, lang = sizes[0]
        others = sum(math.exp(max(-60.0, (best - size) / 4)) for size, _ in sizes[1:])
        margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
        found.append((lang, 1 / (1 + others), margin, margin >= narrow))
    return found


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW,
                      level: int = 6) -> DataFrame:
    """``docs`` with lang_pred, score, margin and accepted for its column ``text``.

    The language whose dictionary gives the smallest size wins; ``margin`` is how much
    larger the second smallest is, as a share. Texts below ``narrow`` are not accepted: they
    are likely in a language without a dictionary, which no dictionary suits much better.
    Null texts, texts without a letter, and all texts if there are no dictionaries get
    ``und``, score 0, and are not accepted. Ties go to the first language in code-point order.
    """
    ship_package(docs.sparkSession)
    columns = list(docs.columns)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [RESULT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = [(lang, zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(
            text, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_dict_id=False))
            for lang, text in sorted(dictionaries.items())]
        for _, c in compressors:
            c.compress(b"")
        for batch in batches:
            readable = batch.column(len(columns)).to_pylist()
            texts = batch.column(columns.index("text"))
            found = classify([texts[i].as_py() if ok else None for i, ok in enumerate(readable)], compressors, narrow)
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            cells = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *cells],
                                             names=[*columns, "lang_pred", "score", "margin", "accepted"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", has_letter.alias("_has_letter")).mapInArrow(run, schema)


def accepted_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, as they are.

    If no row has a language to learn from, none can be rejected for its language: all texts with a letter stay.
    """
    names = {c: c if c == "text" else f"_{c}" for c in docs.columns}
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_language(docs.withColumnsRenamed(names), dictionaries)
    return judged.where("accepted").select(*[F.col(new).alias(c) for c, new in names.items()])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those with a label."""
    docs = documents(spark, base_dir)
    held_out = id_remainder(3) == 1
    known = learn_dictionaries(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), known).drop("text")
