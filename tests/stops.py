"""Fault injection for simulating a node failure partway through a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tillroll.sources import files


@contextmanager
def stopped_before_marker(table: str, after: int = 0) -> Iterator[None]:
    """Let `table` commit `after` batches, then fail the next between writing its data and its commit marker."""
    write_text = files.write_text
    marker_counter = itertools.count()

    def failing_write_text(spark, path: str, text: str = "") -> None:
        if f"/{table}/_finished/" in path and next(marker_counter) == after:
            raise OSError("stopped by the test")
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", failing_write_text), pytest.raises(
        Exception, match="by the test"
    ):
        yield
