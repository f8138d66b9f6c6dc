"""A generalised suffix automaton over sequences of words."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Accepts every substring of the given sequences.

    ``ends[state]`` maps a sequence's number to the end position of an occurrence of the
    state's strings in it.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, symbol in enumerate(sequence, 1):
                last = self._extend(last, symbol)
                self.ends[last].setdefault(number, end)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, end)

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, symbol: Hashable) -> int:
        """The state reached from ``state`` by ``symbol`` whose longest string ends there."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def statistics(self, stream: Iterable[Hashable]) -> Iterable[tuple[int, int]]:
        """For every symbol, the state and length of the longest match that ends there."""
        state = length = 0
        for symbol in stream:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            yield state, length
