"""Fault injection helper that simulates a job crash at a chosen commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from wardbook.storage.versions import VersionedFolder

_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after_commits(
    count: int, error: type[Exception] = RuntimeError
) -> Iterator[None]:
    """Fail the wrapped job immediately after ``count`` commits, or just before its first commit if ``count`` is 0."""
    original_commit = VersionedFolder.commit
    completed_commits = []

    def commit_then_fail(*args) -> None:
        if len(completed_commits) < count:
            completed_commits.append(original_commit(*args))
        if len(completed_commits) == count:
            raise RuntimeError(_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match=_FAILURE_MESSAGE
    ):
        patch.setattr(VersionedFolder, "commit", commit_then_fail)
        yield
