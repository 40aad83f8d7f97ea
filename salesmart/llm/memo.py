"""A bounded cache for values that are costly to compute and often asked for again."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes the value on first use and keeps the recently used ones.

    When ``limit`` entries are full they become the old generation; an old entry
    that is asked for again moves to the new one, the others go at the next turn.
    At most twice ``limit`` entries are held.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
