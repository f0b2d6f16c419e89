"""Inject a failure at a chosen job step to simulate an application crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner: object, step: str, after: bool) -> Iterator[None]:
    """Patch the function ``step`` of ``owner`` to raise before or after it runs, and assert that the error propagates."""
    original = getattr(owner, step)

    def failing_step(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, step, failing_step)
        yield
