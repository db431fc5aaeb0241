"""Fault injection for testing the state left by an interrupted job."""

from collections.abc import Container


def inject_failure(
    monkeypatch, target: object, name: str, on_calls: Container[int]
) -> list[tuple]:
    """Patch `target.name` to raise InterruptedError on the given calls (1-based), and return a log of all calls."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) in on_calls:
            raise InterruptedError(f"stopped in {name}")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
