"""A bounded memory of computed values for the Python side of text operators."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Computes a missing key's value once; forgets everything at ``limit`` keys.

    Natural text repeats its words, so a value per distinct word costs far less
    than one per word.  Keys beyond the length ``longest`` are rare and large, so
    they are computed each time.  Travels to executors empty; inside a broadcast object
    it lives as long as the Python worker.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int | None = None):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        if self.longest and len(key) > self.longest:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value

    def __reduce__(self):
        return Memo, (self.compute, self.limit, self.longest)
