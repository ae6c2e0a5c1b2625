"""A generalised suffix automaton over word keys: finds the longest shared run ending at every word."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """All runs of words that occur in a set of items.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer words.
    """

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        named = [(name, keys.tolist()) for name, keys in items if len(keys)]
        for _, keys in named:
            last = 0
            for key in keys:
                last = self._extend(last, key)
        self.shortest = min([window, *(len(keys) for _, keys in named)])
        self._mark_windows(named)

    def _extend(self, last: int, key: int) -> int:
        """Add the word after the state ``last`` and return the state of the longer run."""
        known = self.steps[last].get(key)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, key, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and key not in self.steps[last]:
            self.steps[last][key] = new
            last = self.link[last]
        if last != -1:
            known = self.steps[last][key]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, key, known)
        return new

    def _split(self, last: int, key: int, known: int) -> int:
        """A state of its own for the runs of ``known`` that are no longer than ``last`` plus the word."""
        short = self._state(dict(self.steps[known]), self.link[known], self.length[last] + 1)
        self.link[known] = short
        while last != -1 and self.steps[last].get(key) == known:
            self.steps[last][key] = short
            last = self.link[last]
        return short

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _mark_windows(self, named: list[tuple[str, list[int]]]) -> None:
        """For each state, the items with its last ``window`` words, and the short items that it ends with."""
        size = len(self.length)
        self.holder = [0] * size
        self.ends: list[list[tuple[int, str]]] = [[] for _ in range(size)]
        order = sorted(range(1, size), key=self.length.__getitem__)
        for state in order:
            parent = self.link[state]
            if self.length[state] >= self.window:
                self.holder[state] = state if self.length[parent] < self.window else self.holder[parent]
        self.items: dict[int, set[str]] = {}
        for name, keys in named:
            state = 0
            for place, key in enumerate(keys, 1):
                state = self.steps[state][key]
                if place >= self.window:
                    self.items.setdefault(self.holder[state], set()).add(name)
            if len(keys) < self.window:
                self.ends[state].append((len(keys), name))
        for state in order:
            if self.ends[self.link[state]]:
                self.ends[state] = self.ends[state] + self.ends[self.link[state]]

    def match(self, keys: list[int], found: set[str]) -> list[tuple[int, int]]:
        """Ranges of words inside windows, in order of their ends; adds the items' names to ``found``."""
        steps, link, length, ends = self.steps, self.link, self.length, self.ends
        state = matched = 0
        spans = []
        for place, key in enumerate(keys, 1):
            while state and key not in steps[state]:
                state = link[state]
                matched = length[state]
            state = steps[state].get(key, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                spans.append((place - self.window, place))
                found |= self.items[self.holder[state]]
            if ends[state]:
                for words, name in ends[state]:
                    if words <= matched:
                        spans.append((place - words, place))
                        found.add(name)
        return spans
