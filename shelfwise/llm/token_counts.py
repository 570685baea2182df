"""Token counts by a linear longest-match automaton.

Greedy longest-match tokenization splits a word into the longest vocabulary piece at its
start, then the longest at the start of the rest, and so on. The vocabulary's trie gets
failure links: where a path ends, the link leads to the state of the text still open, and
a stored number says how many pieces that closes. One pass over the bytes of a word then
gives its number of pieces; the pieces themselves are never built.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.rows import documents
from shelfwise.session import ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_WORDS = 200_000


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts greedy longest-match pieces. Bytes that no piece starts with count as one piece each."""

    def __init__(self, vocabulary: list[bytes]):
        edges: dict[int, int] = {}
        ends = {0: False}
        for piece in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            state = 0
            for byte in piece:
                state = edges.setdefault(state << 8 | byte, len(ends))
                ends.setdefault(state, False)
            ends[state] = True
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in edges.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        link, closed = [0] * len(ends), [0] * len(ends)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, child in children.get(parent, ()):
                queue.append(child)
                if ends[child]:
                    closed[child] = 1
                    continue
                state, count = link[parent], closed[parent]
                while (state << 8 | byte) not in edges:
                    count += closed[state]
                    state = link[state]
                link[child], closed[child] = edges[state << 8 | byte], count
        self.edges, self.link, self.closed = edges, link, closed

    def count(self, word: bytes) -> int:
        edges, link, closed = self.edges, self.link, self.closed
        state = pieces = 0
        for byte in word:
            following = edges.get(state << 8 | byte)
            while following is None:
                pieces += closed[state]
                state = link[state]
                following = edges.get(state << 8 | byte)
            state = following
        while state:
            pieces += closed[state]
            state = link[state]
        return pieces


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Words and tokens of each row of ``docs`` (doc_id, text): doc_id, n_words, n_tokens.

    Words are runs between white space; all but a text's first are matched with a space in
    front, as byte-level vocabularies hold them. Null and empty texts have no tokens. The
    vocabulary, bounded by its file, is broadcast; each task remembers a bounded number of words.
    """
    ship_package(docs.sparkSession)
    matcher = docs.sparkSession.sparkContext.broadcast(LongestMatch(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = matcher.value.count
        known: dict[bytes, int] = {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").encode("utf-8", "replace").split()
                total = 0
                for i, word in enumerate(found):
                    n = known.get(word) if i else None
                    if n is None:
                        n = count(b" " + word if i else word)
                        if i and len(word) < 64:
                            if len(known) >= CACHED_WORDS:
                                known.clear()
                            known[word] = n
                    total += n
                words.append(len(found))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document under the byte-level vocabulary of ``vocabulary_dir`` (or TOKENIZER_DIR)."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, base_dir), read_vocabulary(os.path.join(folder, RANK_FILE)))
