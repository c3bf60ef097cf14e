"""Inject a failure after a job writes its data files but before it creates the commit marker."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from reelmart.sources.folders import Place


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def inject_write_failure(
    should_stop: Callable[[str], bool] = lambda table_path: True,
) -> Iterator[None]:
    """Fail each write to a table whose path matches the ``should_stop`` predicate."""
    original_create = Place.create

    def create_or_fail(location, text=""):
        table_path, is_marker, _ = location.path.partition("/_finished/")
        if is_marker and should_stop(table_path):
            raise Stopped(table_path)
        original_create(location, text)

    with patch.object(Place, "create", create_or_fail):
        yield
