"""Find terms in words that may be misspelled."""

from __future__ import annotations

from collections.abc import Iterable


def edits_allowed(term: str) -> int:
    """Misspellings of short words are too often other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermMatcher(dict):
    """Maps a word to (term, edits) of the closest term, or None.

    The terms form a trie, and a Levenshtein automaton runs over it: a state is
    the set of trie nodes that the letters read so far can have reached, each
    with the edits that it took. States and their moves are worked out when a
    word first needs them, so most words cost a few look-ups, and results are
    remembered by word. A term that ends in ``*`` matches every word that
    begins with it. ``ordinary`` words are no misspellings; they match only a
    term that is spelled alike.
    """

    LIMIT = 500_000  # words, and moves between states, that are remembered

    def __init__(self, terms: list[str], ordinary: Iterable[str] = ()):
        super().__init__()
        self.ordinary = frozenset(ordinary)
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.most = [0]  # edits that any term below a node allows
        for term in terms:
            letters, node = term.rstrip("*"), 0
            for letter in letters:
                self.most[node] = max(self.most[node], edits_allowed(letters))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][letter]
            self.most[node] = max(self.most[node], edits_allowed(letters))
            self.ends[node] = term
        self.start = self._closed({0: 0})
        self.moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add the nodes that are reached by leaving out letters of a term."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                if reached[node] + 1 <= self.most[child] and reached[node] + 1 < reached.get(child, 99):
                    reached[child] = reached[node] + 1
                    todo.append(child)
        return frozenset(reached.items())

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, edits in state:
            steps = [(child, edits + (x != letter)) for x, child in self.children[node].items()]
            for child, cost in [*steps, (node, edits + 1)]:
                if cost <= self.most[child] and cost < reached.get(child, 99):
                    reached[child] = cost
        return self._closed(reached)

    def _best(self, state: frozenset, open_only: bool) -> tuple[int, str] | None:
        found = [(edits, self.ends[node]) for node, edits in state if node in self.ends]
        return min((x for x in found if x[0] <= edits_allowed(x[1].rstrip("*")) and (x[1].endswith("*") or not open_only)), default=None)

    def __missing__(self, word: str) -> tuple[str, int] | None:
        state, best = self.start, None
        for letter in word:
            move = (state, letter)
            if move not in self.moves:
                if len(self.moves) >= self.LIMIT:
                    self.moves.clear()
                self.moves[move] = self._move(state, letter)
            state = self.moves[move]
            if not state:
                break
            begun = self._best(state, open_only=True)
            best = min(filter(None, (best, begun)), default=None)
        whole = self._best(state, open_only=False) if state else None
        best = min(filter(None, (best, whole)), default=None)
        if len(self) >= self.LIMIT:
            self.clear()
        if best and best[0] and word in self.ordinary:
            best = None
        self[word] = result = best and (best[1], best[0])
        return result
