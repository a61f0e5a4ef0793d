"""Fault injection helpers that simulate a job crash at a chosen step."""

from unittest import mock


class InjectedFailure(Exception):
    """Raised by a test to simulate a job crash."""


def inject_failure_at(target: object, method_name: str):
    """Return a patch that makes ``method_name`` on ``target`` raise instead of running."""
    return mock.patch.object(target, method_name, side_effect=InjectedFailure)


def inject_failure_after(target: type, method_name: str):
    """Return a patch that makes ``method_name`` on ``target`` raise right after it completes."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InjectedFailure

    return mock.patch.object(target, method_name, call_then_fail)
