"""Inject a failure at a chosen point in a job to simulate losing a node."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping_at(
    owner: object, name: str, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject an error just before (or `after`) the nth call to `owner.name` and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield
