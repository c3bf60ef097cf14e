"""Multi-member gzip files that tasks write and read by byte range, on any Arrow filesystem."""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from reelmart.sources.folders import Place

_GZIP_WBITS = zlib.MAX_WBITS | 16


class GzipMemberWriter:
    """Appends independently compressed members that together form one gzip stream."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, content: bytes) -> tuple[int, int]:
        """Write a gzip member and return its offset and length."""
        length = self._stream.write(zlib.compress(content, wbits=_GZIP_WBITS))
        self.size += length
        return self.size - length, length


class SharedFolder:
    """A directory identified by its fully qualified URI, so any task can open it."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = re.sub(r"^s3[an]:", "s3:", Place(spark, path).uri())

    @contextmanager
    def new_file(self, suffix: str) -> Iterator[GzipMemberWriter]:
        """Yield a writer for a new file whose name is unique across all task attempts.

        A failed attempt may leave an orphaned file, but no committed Spark output references it.
        """
        file_system, dir_path = FileSystem.from_uri(self._uri)
        file_system.create_dir(dir_path)
        name = uuid.uuid4().hex + suffix
        with file_system.open_output_stream(
            f"{dir_path}/{name}", None, 1 << 20
        ) as stream:
            yield GzipMemberWriter(name, stream)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access with :func:`read_gzip_member`."""
        file_system, dir_path = FileSystem.from_uri(self._uri)
        return file_system.open_input_file(f"{dir_path}/{name}")


def read_gzip_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a single range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
