"""Factor vectors in files that tasks map into memory, sorted by group and id.

Scoring needs every book for every reader. Instead of sending books to each block of
readers, their factors are written once to the shared folder, and a task maps the files that
it reads. Workers of one machine then share the pages. Files in a store that cannot be
mapped are fetched one by one to a nameless local copy and mapped there.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_path, ship_package

FILE_ROWS = 1 << 18
INDEX = "grp long, first long, start int, stop int, rows int, width int, path string"


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix of doubles."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


@lru_cache(maxsize=256)
def map_vectors(path: str, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a file that ``put_vectors`` wrote."""
    system, name = fs.FileSystem.from_uri(path)
    local = isinstance(system, fs.LocalFileSystem)
    if not local:
        handle, name_here = tempfile.mkstemp()
        with os.fdopen(handle, "wb") as out, system.open_input_stream(name) as source:
            while piece := source.read(1 << 22):
                out.write(piece)
        name = name_here
    data = np.memmap(name, np.uint8, "r")
    if not local:
        os.unlink(name)  # the copy made above; it stays readable while it is mapped
    return data[:8 * rows].view(np.int64), data[8 * rows:].view(np.float64).reshape(rows, width)


def put_vectors(folder: str, ids: np.ndarray, vectors: np.ndarray) -> str:
    """Write ids and vectors to a new file in ``folder`` and return its path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{root}/{name}") as out:
        out.write(np.ascontiguousarray(ids, np.int64))
        out.write(np.ascontiguousarray(vectors, np.float64))
    return f"{folder}/{name}"


@dataclass(frozen=True)
class FactorFile:
    """Where the vectors are: for each group, rows ``start`` to ``stop`` of some files, in ascending order of ids."""

    pieces: dict[int, tuple]
    size: int

    def chunks(self, rows: int, group: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, vectors and biases of a group, at most ``rows`` at a time, ids ascending."""
        for start, stop, length, width, path in self.pieces.get(group, ()):
            ids, vectors = map_vectors(path, length, width)
            for at in range(start, stop, rows):
                piece = slice(at, min(at + rows, stop))
                yield np.asarray(ids[piece]), np.asarray(vectors[piece, :-1]), np.asarray(vectors[piece, -1])


def write_factor_file(books: DataFrame, group: str | None = None) -> FactorFile:
    """Write ``books`` (book_id, features and perhaps bias; no id twice in a group) to the shared folder.

    The driver keeps a line for each file of at most ``FILE_ROWS`` books and each group in
    it. A repeated task writes other files; only those of the task that counts are listed.
    """
    spark = books.sparkSession
    ship_package(spark)
    folder = new_work_path(spark, "factors")
    bias = F.coalesce(F.col("bias").cast("double"), F.lit(0.0)) if "bias" in books.columns else F.lit(0.0)
    named = F.col(group).cast("long") if group else F.lit(0).cast("long")
    rows = books.select(named.alias("grp"), F.col("book_id").cast("long").alias("book_id"),
                        F.concat(F.col("features").cast("array<double>"), F.array(bias)).alias("vector"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= FILE_ROWS:
                yield put(held)
                held, count = [], 0
        if count:
            yield put(held)

    def put(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        groups, ids = table.column("grp").to_numpy(), table.column("book_id").to_numpy()
        vectors = matrix(table.column("vector"))
        path = put_vectors(folder, ids, vectors)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1])
        n = len(starts)
        return pa.RecordBatch.from_arrays(
            [pa.array(groups[starts]), pa.array(ids[starts]), pa.array(starts.astype(np.int32)),
             pa.array(np.append(starts[1:], len(ids)).astype(np.int32)), pa.array([len(ids)] * n, pa.int32()),
             pa.array([vectors.shape[1]] * n, pa.int32()), pa.array([path] * n)],
            names=["grp", "first", "start", "stop", "rows", "width", "path"])

    order = ["grp", "book_id"]
    index = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX).collect()
    pieces: dict[int, tuple] = {}
    for r in sorted(index, key=lambda r: (r.grp, r.first)):
        pieces[r.grp] = (*pieces.get(r.grp, ()), (r.start, r.stop, r.rows, r.width, r.path))
    return FactorFile(pieces, sum(r.stop - r.start for r in index))
