"""Fault injection helpers to simulate job failures such as a lost node or a full disk."""

from itertools import count


class InjectedFault(RuntimeError):
    """An error deliberately raised by a test."""


def fail_on_calls(monkeypatch, target, name, *call_numbers, after_work=False):
    """Patch a function to raise `InjectedFault` on the given calls (1-based).

    Return a list that records the positional arguments of every call.
    """
    original = getattr(target, name)
    counter = count(1)
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if next(counter) not in call_numbers:
            return original(*args, **kwargs)
        if after_work:
            original(*args, **kwargs)
        raise InjectedFault(f"{name} was made to fail")

    monkeypatch.setattr(target, name, wrapper)
    return calls
