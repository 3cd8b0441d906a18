"""A bidirectional FM-index (Lam et al., 2009) over one vocabulary shard, with vectorized search for many words.

The words are concatenated into a circular text with a delimiter before each. A pattern is represented by two suffix
array intervals of equal size: one for the pattern in the text, and one for the reversed pattern in the reversed text.
Extending the pattern at either end narrows both intervals, so a search can switch direction at any time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from flightspark.llm.arrays import lengths_to_bounds

DELIMITER = 0
LEFT, RIGHT = -1, 1


class Matches(NamedTuple):
    """A batch of partial matches, each tagged with the index of its query in `search`.

    `near` is the interval start for the current search direction, and `far` is the start for the opposite direction.
    """

    search: np.ndarray
    near: np.ndarray
    far: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> Matches:
        return Matches(*(column[selector] for column in self))

    def turned(self) -> Matches:
        """Swap the two intervals so that the matches can be extended in the opposite direction."""
        return self._replace(near=self.far, far=self.near)

    @staticmethod
    def together(*batches: Matches) -> Matches:
        return Matches(*map(np.concatenate, zip(*batches)))


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a circular text, stored as a wavelet matrix with one level per symbol bit."""

    def __init__(self, text: np.ndarray):
        self.suffixes = _sorted_rotations(text)
        symbols = text[self.suffixes - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._levels.append((bit, lengths_to_bounds(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        # Per-symbol offset from its positions in the last level to the ranks of the suffixes that start with it.
        _, first_indices, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._shift = (lengths_to_bounds(counts)[:-1] - first_indices).astype(np.int32)

    def extend(self, matches: Matches, symbols: np.ndarray) -> Matches:
        """Extend each match by its corresponding symbol, dropping those that no longer occur in the text."""
        query_ids, near, far, size = matches
        for bit, zero_ranks in self._levels:
            is_one = (symbols >> bit & 1).astype(bool)
            zeros_before = zero_ranks[near]
            zeros_within = zero_ranks[near + size] - zeros_before
            near = np.where(is_one, zero_ranks[-1] + near - zeros_before, zeros_before)
            far = far + zeros_within * is_one
            size = np.where(is_one, size - zeros_within, zeros_within)
        return Matches(query_ids, near + self._shift[symbols], far, size).take(size > 0)

    def branch(self, matches: Matches) -> tuple[Matches, np.ndarray]:
        """Return all one-symbol extensions of `matches` that occur in the text, and the symbol each one adds."""
        symbols = np.zeros_like(matches.search)
        for bit, zero_ranks in self._levels:
            query_ids, near, far, size = matches
            zeros_before = zero_ranks[near]
            zeros_within = zero_ranks[near + size] - zeros_before
            one_branch = Matches(
                query_ids,
                zero_ranks[-1] + near - zeros_before,
                far + zeros_within,
                size - zeros_within,
            )
            branches = Matches.together(
                Matches(query_ids, zeros_before, far, zeros_within), one_branch
            )
            matches = branches.take(branches.size > 0)
            symbols = np.concatenate([symbols, symbols | 1 << bit])[branches.size > 0]
        return matches._replace(near=matches.near + self._shift[symbols]), symbols


class WordIndex:
    """An FM-index over one or more distinct `words`, each identified by its position in the input."""

    def __init__(self, words: Sequence[str]):
        self._lengths = np.array([len(word) for word in words])
        _, char_codes = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            return_inverse=True,
        )
        # The text is circular, so the trailing delimiter duplicates the leading one.
        self._text = np.insert(
            char_codes.astype(np.int32) + 1, lengths_to_bounds(self._lengths), DELIMITER
        )
        self._starts = lengths_to_bounds(self._lengths + 1)[:-1] + 1
        self._towards = {
            LEFT: _BurrowsWheelerTransform(self._text[:-1]),
            RIGHT: _BurrowsWheelerTransform(self._text[:0:-1]),
        }

    def one_edit_away(
        self,
        words: np.ndarray,
        first_pos: np.ndarray,
        last_pos: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each of `words` with the words reachable by one substitution or deletion in [`first_pos`, `last_pos`].

        The part of the word that precedes this range in `direction` is matched exactly, out to its delimiter. The
        search then switches direction and matches the remainder with one edit. Only the first character of a run of
        equal characters is ever deleted, so each pair is found once, at a single position.
        """
        start = self._starts[words]
        forward_bwt = self._towards[direction]
        backward_bwt = self._towards[-direction]
        delimiters = {LEFT: start - 1, RIGHT: start + self._lengths[words]}
        edit_start = start + (first_pos if direction == RIGHT else last_pos)
        zeros = np.zeros(len(words), np.int32)
        initial = Matches(
            np.arange(len(words)), zeros, zeros, zeros + len(self._text) - 1
        )
        exact = self._match(
            backward_bwt,
            initial,
            edit_start - direction,
            delimiters[-direction],
            -direction,
        ).turned()

        edited = [exact.take(slice(0))]
        resume_positions = [edit_start[:0]]
        for step in range(int((last_pos - first_pos).max(initial=-1)) + 1):
            exact = exact.take(step <= (last_pos - first_pos)[exact.search])
            positions = edit_start[exact.search] + step * direction
            extensions, symbols = forward_bwt.branch(exact)
            original_symbols = self._text[
                edit_start[extensions.search] + step * direction
            ]
            substitutions = extensions.take(
                (symbols != DELIMITER) & (symbols != original_symbols)
            )
            edited.append(
                Matches.together(
                    substitutions,
                    exact.take(self._text[positions] != self._text[positions - 1]),
                )
            )
            resume_positions.append(
                edit_start[edited[-1].search] + (step + 1) * direction
            )
            exact = forward_bwt.extend(exact, self._text[positions])

        candidates = Matches.together(*edited)
        reindexed = candidates._replace(search=np.arange(len(candidates.search)))
        hits = self._match(
            forward_bwt,
            reindexed,
            np.concatenate(resume_positions),
            delimiters[direction][candidates.search],
            direction,
        )
        hit_delimiters = self._towards[LEFT].suffixes[
            hits.near if direction == LEFT else hits.far
        ]
        return words[candidates.search[hits.search]], np.searchsorted(
            self._starts, hit_delimiters + 1
        )

    def _match(
        self,
        bwt: _BurrowsWheelerTransform,
        matches: Matches,
        start: np.ndarray,
        end: np.ndarray,
        direction: int,
    ) -> Matches:
        """Extend each match exactly with the text from its query's `start` position to its `end`, inclusive."""
        completed, offset = [matches.take(slice(0))], 0
        while len(matches.search):
            matches = bwt.extend(matches, self._text[start[matches.search] + offset])
            is_complete = start[matches.search] + offset == end[matches.search]
            completed.append(matches.take(is_complete))
            matches = matches.take(~is_complete)
            offset = offset + direction
        return Matches.together(*completed)


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Sort the rotations of a circular text by prefix doubling and return their start offsets."""
    ranks, prefix_length = text.astype(np.int64), 1
    while ranks.max() < len(text) - 1 and prefix_length < len(text):
        _, ranks = np.unique(
            ranks * len(text) + np.roll(ranks, -prefix_length), return_inverse=True
        )
        prefix_length *= 2
    return np.argsort(ranks)
