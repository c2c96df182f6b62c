"""Byte-range reads and whole-file writes from Spark tasks, on any file system supported by Arrow."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from shelfrank.sources import files

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the absolute URI of an output folder. Raise ``FileExistsError`` if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.absolute(spark, folder)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


def temp_path_for(address: str) -> str:
    """Return a unique, hidden temp path next to ``address``. A failed task leaves only temp files behind."""
    folder, name = posixpath.split(address)
    return f"{folder}/.{name}.{uuid4().hex}"


def create_file(address: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _resolve_filesystem(address)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def publish(temp_address: str, address: str) -> None:
    """Move a completed temp file to its final path, unless a previous attempt already moved it."""
    (file_system, temp_path), (_, path) = _resolve_filesystem(
        temp_address
    ), _resolve_filesystem(address)
    if (
        file_system.get_file_info(temp_path).is_file
        or not file_system.get_file_info(path).is_file
    ):
        file_system.move(temp_path, path)


@contextmanager
def published_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and move it to ``address`` on success. All task attempts must write identical bytes."""
    with create_file(temp_address := temp_path_for(address)) as stream:
        yield stream
    publish(temp_address, address)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (scheme required, no percent-encoding) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", address, re.DOTALL
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    file_system, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


class BufferedRangeReader:
    """Random-access reader that prefetches one byte range of an open file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self.file_size = file.size()
        self._ahead = file.read_at(min(end, self.file_size) - start, start)

    def read(self, offset: int, size: int) -> bytes:
        """Read ``size`` bytes at the given file offset, returning fewer only at the end of the file."""
        size = max(min(size, self.file_size - offset), 0)
        if 0 <= offset - self._start <= len(self._ahead) - size:
            return self._ahead[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset) if size else b""
