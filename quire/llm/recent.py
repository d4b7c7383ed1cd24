"""A cache bounded in bytes that keeps what was used last."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from typing import Any

# What a pair of short strings takes in a dictionary besides their characters.
ENTRY_BYTES = 200


class RecentlyUsed:
    """Entries in two generations.

    ``lacking`` brings what is wanted next into ``now`` and names the rest.
    When ``now`` has taken half of the room, it becomes the older generation;
    entries that aren't wanted again before the next change are forgotten.
    """

    def __init__(self, most_bytes: int):
        self.room = most_bytes // 2
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.held = 0

    def lacking(self, wanted: set[str]) -> set[str]:
        if self.held > self.room:
            self.before, self.now, self.held = self.now, {}, 0
        unknown = wanted.difference(self.now)
        if self.before:
            new = unknown.difference(self.before)
            self.add({k: self.before[k] for k in unknown - new})
            unknown = new
        return unknown

    def clear(self) -> None:
        self.now, self.before, self.held = {}, {}, 0

    def add(self, entries: Mapping[str, bytes]) -> None:
        self.now.update(entries)
        self.held += (ENTRY_BYTES * len(entries) + sum(map(len, entries))
                      + sum(map(len, entries.values())))


_HELD: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """What this worker keeps from task to task, made when first asked for.
    There is one such thing at a time, since workers outlive the jobs they serve."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def forget() -> None:
    """Give the memory of earlier jobs back; for tasks that need it themselves."""
    _HELD.clear()
