"""Fault injection helpers that simulate a node failure in the middle of a transaction."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillbook.filesystem import FileSystem
from tillbook.sources.partitioned import PartitionedTable

# Path fragments for where a transaction moves its manifest: on commit, and once it is applied.
BEFORE_COMMIT = "_changes/pending/"
BEFORE_DONE = "_changes/applied/"


@contextmanager
def stopped_at(place: str) -> Iterator[None]:
    """Inject a failure on any move to a path containing ``place`` and assert the block raises it."""
    original_move = FileSystem.move

    def failing_move(file_system: FileSystem, source: str, target: str) -> None:
        if place in target:
            raise OSError("stopped by the test")
        original_move(file_system, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "move", failing_move)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_after_overwrite() -> Iterator[None]:
    """Inject a failure right after a table overwrite and assert the block raises it."""
    original_overwrite = PartitionedTable.overwrite

    def failing_overwrite(*args) -> None:
        original_overwrite(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "overwrite", failing_overwrite)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
