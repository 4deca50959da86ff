"""Fault injection for simulating a job crash at a chosen point."""

import pytest


class Stopped(Exception):
    pass


def fail_next_call(
    monkeypatch: pytest.MonkeyPatch,
    target: type,
    method_name: str,
    afterwards: bool = False,
) -> None:
    """Patch a method to raise ``Stopped`` on its next call. If ``afterwards`` is true, run the original first."""
    original = getattr(target, method_name)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method_name, fail_once)
