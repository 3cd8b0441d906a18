"""Generalized suffix automaton (Blumer et al., 1985) that accepts every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

INITIAL_STATE = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings that share the same end positions.

    For each state, `moves` holds its transitions, `longest` the length of its longest substring and `link` its suffix
    link. `ends` lists its end positions as (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = INITIAL_STATE
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                while state != INITIAL_STATE:
                    self.ends[state].append((sequence_index, length))
                    state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest accepted substring ending at each token."""
        state, length = INITIAL_STATE, 0
        for token in tokens:
            while state != INITIAL_STATE and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, INITIAL_STATE, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
