"""Fault injection helpers for failing a job at a specific point."""

from itertools import count
from unittest import mock


class InjectedFailure(Exception):
    """Raised to simulate a failure in tests."""


def fail_once(
    target_class: type, method_name: str, after: int = 0, when_done: bool = False
):
    """Patch a method to raise ``InjectedFailure`` once, following ``after`` normal calls.

    If ``when_done`` is true, the failing call runs the original method before raising.
    """
    original = getattr(target_class, method_name)
    call_counter = count()

    def patched(*args, **kwargs):
        if next(call_counter) != after:
            return original(*args, **kwargs)
        if when_done:
            original(*args, **kwargs)
        raise InjectedFailure

    return mock.patch.object(target_class, method_name, patched)
