"""Fault injection to simulate a node failure at a chosen step of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at(
    target: object,
    name: str,
    when: Callable[..., bool] = lambda *_, **__: True,
    after: bool = False,
    seen_as: type[Exception] = SimulatedCrash,
) -> Iterator[None]:
    """Inject a crash just before, or just `after`, a call to `target.name` whose arguments satisfy `when`."""
    original = getattr(target, name)

    def inject_fault(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(f"stopped at {name}")

    with patch.object(target, name, inject_fault), pytest.raises(
        seen_as, match=f"stopped at {name}"
    ):
        yield
