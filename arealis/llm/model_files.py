"""Array file I/O on shared storage, with atomic writes and zero-copy local reads."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

from arealis.sources.files import arrow_location


def write_sections(location: str, sections: Sequence[np.ndarray]) -> int:
    """Write arrays of 64-bit values and return the file size in bytes."""
    header = np.array([len(sections), *map(len, sections)], np.uint64)
    data = np.concatenate(
        [
            header,
            *(np.ascontiguousarray(section).view(np.uint64) for section in sections),
        ]
    )
    with _open_atomic_writer(location) as stream:
        stream.write(data.data)
    return data.nbytes


def read_sections(location: str) -> list[np.ndarray]:
    """Read the arrays written by :func:`write_sections` as ``uint64``."""
    data = np.frombuffer(_read_buffer(location), np.uint64)
    header_length = int(data[0]) + 1
    return np.split(
        data[header_length:], np.cumsum(data[1 : header_length - 1]).tolist()
    )


def write_arrays(location: str, arrays: Sequence[np.ndarray | pa.Array]) -> None:
    """Write arrays of any type as the list columns of a single-row Arrow IPC file."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    with _open_atomic_writer(location) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


def read_arrays(location: str) -> list[pa.Array]:
    return [
        column.values
        for column in pa.ipc.open_file(_read_buffer(location)).get_batch(0).columns
    ]


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place, so readers never see a partial file."""
    filesystem, path = arrow_location(location)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(
        temp_path := f"{path}.{uuid.uuid4().hex}"
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _read_buffer(location: str) -> pa.Buffer:
    """Memory-map a local or mounted file, or download a remote file in full."""
    filesystem, path = arrow_location(location)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return source.read_buffer()
