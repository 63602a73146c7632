"""A generalized suffix automaton for matching any substring of a set of sequences."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Built online in linear time and space (Blumer et al., 1985), restarting at the root for each sequence.

    A state represents the substrings that share a set of end positions. ``lengths`` holds the length of each
    state's longest substring, and ``links`` holds its suffix link: the state of its longest suffix with
    more end positions. State 0 is the root.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring that ends at each token."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is this state's plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone
