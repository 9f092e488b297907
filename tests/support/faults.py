"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """Raised by a test to simulate a crash."""


@contextmanager
def stop_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise on its ``call``-th invocation, and assert that the block fails."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
