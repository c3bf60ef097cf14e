"""Executor-side helpers for listing and reading many small files on a shared mount."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

FILES_PER_BUNDLE = 500


def list_bundles(
    _: Iterable[pa.RecordBatch], folder: str, suffix: str
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of ``paths`` for files ending in ``suffix``, without opening the files."""
    for paths in batched(_iter_paths(folder, suffix), FILES_PER_BUNDLE):
        yield pa.record_batch({"paths": [paths]})


def read_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per bundle, with each file's ``path`` and ``content``."""
    for batch in batches:
        for bundle in batch["paths"]:
            paths = bundle.as_py()
            yield pa.record_batch(
                {"path": paths, "content": list(map(_read_bytes, paths))}
            )


def _iter_paths(folder: str, suffix: str) -> Iterator[str]:
    """Yield the paths of files ending in ``suffix``.

    Like Spark, skip hidden entries and recurse only into ``column=value`` partition directories.
    """
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.name.startswith((".", "_")):
                continue
            if entry.name.endswith(suffix) and entry.is_file():
                yield entry.path
            elif "=" in entry.name and entry.is_dir():
                yield from _iter_paths(entry.path, suffix)


def _read_bytes(path: str) -> bytes:
    with open(path, "rb", buffering=0) as file:
        return file.read()
