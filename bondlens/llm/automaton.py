"""A suffix automaton over word sequences that knows how often each sequence occurs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """States are sets of end positions; ``times`` counts them, each text as often as it is weighted."""

    def __init__(self, texts: Sequence[tuple[Sequence, int]]):
        self.next: list[dict] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]
        for text, weight in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
                self.times[last] += weight
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def _add(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.times.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state of the sequence that leads from ``state`` by ``word``, parted from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def repeated(self, text: Sequence) -> Iterator[int]:
        """For each word, the length of the longest sequence ending there that occurs at least twice."""
        state = length = 0
        for word in text:
            while True:
                target = self.next[state].get(word)
                if target is not None and self.times[target] > 1:
                    state, length = target, length + 1
                    break
                if not state:
                    length = 0
                    break
                state = self.link[state]
                length = self.length[state]
            yield length
