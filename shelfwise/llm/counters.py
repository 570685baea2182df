"""Approximate counts of hashed keys in a table that grows with the number of keys.

The table lies in files in the shared folder, one for each part, which tasks map into
memory. Keys of one slot share its count, so a count is never too low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.arrays import map_arrays, write_arrays
from shelfwise.session import new_work_path

PART_BITS = 22
HELD_KEYS = 1 << 22
STEPS = 8  # counts are kept as logarithms, so many steps for each doubling


class Counters:
    """Paths of the parts of a table of 2 ** ``bits`` counts; opened where it is first used."""

    def __init__(self, bits: int, parts: dict[int, str]):
        self.bits, self.parts, self.open = bits, parts, None

    def __getstate__(self) -> dict:
        return {"bits": self.bits, "parts": self.parts, "open": None}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The logarithm code of each key's count: 0 for none, ``STEPS`` for one, and so on."""
        if self.open is None:
            self.open = {p: map_arrays(path, 1 << min(self.bits, PART_BITS), np.uint8)[0] for p, path in self.parts.items()}
        slots = slots_of(keys, self.bits)
        part, at = slots >> PART_BITS, slots & ((1 << PART_BITS) - 1)
        out = np.zeros(len(keys), np.uint8)
        for p, table in self.open.items():
            if self.bits <= PART_BITS:
                return table[at]
            here = np.flatnonzero(part == p)
            out[here] = table[at[here]]
        return out


def slots_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def count_keys(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int) -> Counters:
    """Count the well mixed 64-bit ``keys`` of all batches of ``rows``, in about ``expected`` slots.

    Tasks send the sorted places of their keys as compressed distances, so what is shuffled
    grows with the number of keys and not with the size of the table.
    """
    bits = max(16, int(expected).bit_length())
    folder = new_work_path(rows.sparkSession, "counters")
    width = 1 << min(bits, PART_BITS)

    def places(held: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(slots_of(np.concatenate(held), bits))
        parts = np.unique(slots >> PART_BITS)
        edges = np.append(np.searchsorted(slots, parts << PART_BITS), len(slots))
        packed = [pa.compress(np.diff(slots[a:b] - (p << PART_BITS), prepend=0).astype(np.uint32).tobytes(), "zstd", asbytes=True)
                  for p, a, b in zip(parts, edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(np.diff(edges), pa.int32()),
                                           pa.array(packed, pa.binary())], names=["part", "n", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for some in keys(batch):
                held.append(some)
                size += len(some)
                if size >= HELD_KEYS:
                    yield places(held)
                    held, size = [], 0
        if size:
            yield places(held)

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.int64)
        for n, packed in zip(part["n"], part["places"]):
            steps = np.frombuffer(pa.decompress(packed, int(n) * 4, "zstd", asbytes=True), np.uint32)
            total += np.bincount(np.cumsum(steps, dtype=np.int64), minlength=width)
        codes = np.minimum(np.round(STEPS * np.log2(1 + total)), 255).astype(np.uint8)
        return pd.DataFrame({"part": part["part"].iloc[:1], "path": [write_arrays(folder, codes)]})

    found = rows.mapInArrow(run, "part int, n int, places binary").groupBy("part").applyInPandas(add, "part int, path string")
    return Counters(bits, {r["part"]: r["path"] for r in found.collect()})
