"""Fault injection that simulates an application crash at a given commit."""

from contextlib import contextmanager
from itertools import count

import pytest

from ontime.sources import filesystem


@contextmanager
def stopping_at(table: str, commit: int = 1, after: bool = False):
    """Inject a failure just before or after the ``commit``-th commit to ``table`` and expect the block to raise it."""
    original_publish = filesystem.publish_text
    commit_counter = count(1)

    def failing_publish(spark, path, text):
        should_fail = (
            f"/warehouse/{table}/versions/" in path and next(commit_counter) == commit
        )
        if after or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(filesystem, "publish_text", failing_publish)
        yield
