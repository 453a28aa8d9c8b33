"""Binary part files in a folder that every executor reaches.

Spark's writers have no format for archives and token shards, so these come as
Python data sources.  A task writes under a temporary name; the driver gives the
files their final names once all tasks have succeeded.  Repeated and speculative
tasks therefore leave no duplicates.  Paths may be any URI that pyarrow opens
(local or mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSourceArrowWriter, InputPartition, WriterCommitMessage

TEMPORARY = "_writing-"


@dataclass
class Written(WriterCommitMessage):
    """Temporary and final names of the files of one task."""

    files: list[tuple[str, str]]


@dataclass
class ByteRange(InputPartition):
    """Bytes ``start`` to ``end`` of one file."""

    path: str
    start: int
    end: int


def list_files(folder: str, suffix: str) -> list[fs.FileInfo]:
    """Finished part files in name order."""
    store, root = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(root))
    return sorted((f for f in found if f.path.endswith(suffix) and TEMPORARY not in f.path), key=lambda f: f.path)


def open_file(folder: str, path: str) -> pa.NativeFile:
    """Open a file that ``list_files(folder)`` returned."""
    return fs.FileSystem.from_uri(folder)[0].open_input_file(path)


class BlockReader:
    """Small reads at rising offsets, served from one block of the file at a time."""

    def __init__(self, file: pa.NativeFile, block: int = 4 << 20):
        self.file, self.block = file, block
        self.start, self.data = 0, b""

    def read_at(self, n: int, start: int) -> bytes:
        """Up to ``n`` bytes from ``start`` on; fewer only at the end of the file."""
        if start < self.start or start + n > self.start + len(self.data):
            self.start, self.data = start, self.file.read_at(max(n, self.block), start)
        return self.data[start - self.start:start - self.start + n]


class PartWriter(DataSourceArrowWriter):
    """Base of writers whose tasks write whole files.

    Subclasses give ``parts(batches)``: (final name, iterator of bytes) pairs.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[bytes]]]:
        raise NotImplementedError

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root, recursive=True)
        files = []
        for name, chunks in self.parts(iterator):
            files.append((f"{root}/{TEMPORARY}{uuid.uuid4().hex}", f"{root}/{name}"))
            with store.open_output_stream(files[-1][0]) as out:
                for chunk in chunks:
                    out.write(chunk)
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store = fs.FileSystem.from_uri(self.folder)[0]
        for temporary, final in (names for m in messages if m for names in m.files):
            store.move(temporary, final)

    def abort(self, messages: list[Written | None]) -> None:
        store = fs.FileSystem.from_uri(self.folder)[0]
        for temporary, _ in (names for m in messages if m for names in m.files):
            store.delete_file(temporary)
