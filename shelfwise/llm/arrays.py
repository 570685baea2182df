"""Numpy arrays in the cluster's shared folder: written by tasks, memory-mapped by others."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write ``arrays`` one after the other to a new file in ``folder`` and return its path.

    A repeated task writes another file, and only the path it returns counts.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{root}/{name}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
    return f"{folder}/{name}"


def map_arrays(path: str, length: int | list[int], *kinds: type) -> list[np.ndarray]:
    """The arrays of a file, ``length`` items each (or one length for each array), mapped into memory.

    A file in a store that cannot be mapped is fetched first; its local copy has no name
    any more once it is mapped, so it goes with the process.
    """
    system, name = fs.FileSystem.from_uri(path)
    local = isinstance(system, fs.LocalFileSystem)
    if not local:
        handle, copy = tempfile.mkstemp()
        with os.fdopen(handle, "wb") as out, system.open_input_stream(name) as source:
            while piece := source.read(1 << 22):
                out.write(piece)
        name = copy
    lengths = [length] * len(kinds) if isinstance(length, int) else length
    data = np.memmap(name, np.uint8, "r") if any(lengths) else np.zeros(0, np.uint8)
    if not local:
        os.unlink(name)
    ends = np.cumsum([0] + [n * np.dtype(k).itemsize for n, k in zip(lengths, kinds)])
    return [data[a:b].view(k) for a, b, k in zip(ends, ends[1:], kinds)]
