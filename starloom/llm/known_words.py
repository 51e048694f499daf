"""A bounded memory of what was worked out for words."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Value = TypeVar("Value")


class KnownWords:
    """Remembers values of words that keep coming up.

    There are two tables. A word that is met again moves to the young one; when
    that is full it becomes the old one, whose own words are given up. So words
    that occur once, which are most of a large corpus's words, don't push out
    the frequent ones, and at most twice ``limit`` words are held, and those of
    the texts at hand.
    """

    def __init__(self, limit: int, work_out: Callable[[list[str]], list[Value]]):
        self.limit, self.work_out = limit, work_out
        self.young: dict[str, Value] = {}
        self.old: dict[str, Value] = {}

    def of(self, texts: list[list[str]]) -> dict[str, Value]:
        """A table that holds at least the words of the texts."""
        if len(self.young) > self.limit:
            self.young, self.old = {}, self.young
        new = set().union(*texts).difference(self.young)
        again = new & self.old.keys()
        self.young.update((word, self.old[word]) for word in again)
        new = list(new - again)
        self.young.update(zip(new, self.work_out(new), strict=True))
        return self.young
