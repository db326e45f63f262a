"""Fault injection for simulating job failures at commit boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from material_ledger.sources.files import Folder


@contextmanager
def stopped_at_commit(number: int = 1, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before commit ``number``, or just after if ``committed``."""
    original_publish = Folder.publish_text
    commit_calls = []

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if not folder.path.endswith("_commits"):
            return original_publish(folder, name, text)
        commit_calls.append(name)
        should_fail = len(commit_calls) >= number
        if committed or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with (
        patch.object(Folder, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
