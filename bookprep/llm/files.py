"""Files that tasks write and read themselves, on any file system that Arrow can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import dataset, fs


def write_file(uri: str, data: bytes) -> None:
    """Write a whole file. It appears under its name only when complete, so a repeated or
    stopped task leaves no part of one."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(partial, compression=None) as out:
        out.write(data)
    system.move(partial, path)


def open_file(uri: str):
    """A file to read at any offset."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def file_exists(uri: str) -> bool:
    system, path = fs.FileSystem.from_uri(uri)
    return system.get_file_info(path).type == fs.FileType.File


def read_batches(folder: str, columns: list[str], wanted, rows: int) -> Iterator[pa.RecordBatch]:
    """The wanted rows of a folder of Parquet files, a few at a time; parts of files in which no
    row can be wanted are not read."""
    system, path = fs.FileSystem.from_uri(folder)
    table = dataset.dataset(path, format="parquet", filesystem=system)
    return table.to_batches(
        columns=columns, filter=wanted, batch_size=rows, batch_readahead=1, fragment_readahead=1, use_threads=False
    )
