"""Detect license names and notices, including modified notices, with a suffix automaton built from all templates.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Streaming a document
through the automaton gives the longest template substring ending at each word. Long matches that appear in the same
order in both the document and a template are chained into a span, which covers part of that template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, sort_array, zeroifnull

from flightspark.llm.automaton import INITIAL_STATE, SuffixAutomaton
from flightspark.llm.corpus import documents
from flightspark.llm.license_texts import TEMPLATES, LicenseTemplate
from flightspark.llm.tasks import Columns, map_batch_slices
from flightspark.llm.texts import ALPHANUMERIC_LOWER_TABLE, Words

SPAN_TYPE = "struct<first_word: long, last_word: long, template: int, label: string, coverage: double>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 5,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Scan documents for licenses and return each row's `doc_id`, `n_words`, `spans`, `labels` and `score`.

    A span has the zero-based positions of its first and last word, its template's index and label, and the fraction
    of the template's words that it covers. It is chained from matches of at least `min_match` words that are at most
    `max_gap` words apart. When notice spans mostly overlap, only the best match is kept.
    `labels` has the sorted, distinct labels of the spans that reach `min_coverage`; `score` is the maximum coverage.

    A null or empty text yields zero words, empty lists and a score of 0. Every input row produces a result, including
    duplicates and rows with a null id. No shuffle is required.
    A very long text is processed in one piece and takes about 20 times its size in memory.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap)
    scanned = map_batch_slices(
        documents(docs),
        scanner.scan,
        f"doc_id long, n_words long, spans array<{SPAN_TYPE}>",
    )
    qualifying_spans = F.filter("spans", lambda span: span["coverage"] >= min_coverage)
    labels = sort_array(array_distinct(qualifying_spans["label"]))
    score = zeroifnull(array_max("spans.coverage"))
    return scanned.withColumns({"labels": labels, "score": score})


class _MatchChain(NamedTuple):
    """A chain of `covered` matched words, spanning [`start`, `end`) in a document up to `template_end` in a template."""

    covered: int
    start: int
    end: int
    template_end: int


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_match: int, max_gap: int
    ):
        words = Words.of(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC_LOWER_TABLE,
        )
        if min_match < 2 or not words.counts.all():
            raise ValueError(
                "matches need at least two words, and every template at least one"
            )
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._automaton = SuffixAutomaton(
            [words.hashes[start:end].tolist() for start, end in pairwise(words.bounds)]
        )
        self._pairs = pd.Index(np.unique(words.ngrams(2)[words.places > 0]))
        is_whole = np.array([template.whole for template in templates], bool)
        self._name_starts = np.unique(words.hashes[words.bounds[:-1][is_whole]])
        self._names_at = [
            [
                template_id
                for template_id, end in ends
                if templates[template_id].whole and end == self._sizes[template_id]
            ]
            for ends in self._automaton.ends
        ]

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"], ALPHANUMERIC_LOWER_TABLE)
        segments_by_row = defaultdict(list)
        for start, end in self._stretches(words):
            segments_by_row[words.owners[start]].append(
                (int(words.places[start]), words.hashes[start:end].tolist())
            )
        spans = [
            self._spans(segments_by_row[row]) if row in segments_by_row else []
            for row in range(len(batch))
        ]
        return [batch["doc_id"], words.counts, spans]

    def _stretches(self, words: Words) -> Iterator[tuple[int, int]]:
        """Return the word ranges that could contain a match. No match crosses a bigram absent from all templates."""
        bounds = np.append(
            np.flatnonzero(self._pairs.get_indexer(words.ngrams(2)) < 0),
            len(words.hashes),
        )
        name_segments = (
            np.searchsorted(
                bounds,
                np.flatnonzero(np.isin(words.hashes, self._name_starts)),
                side="right",
            )
            - 1
        )
        candidates = np.union1d(
            np.flatnonzero(np.diff(bounds) >= self._min_match), name_segments
        )
        return zip(bounds[candidates], bounds[candidates + 1])

    def _spans(self, segments: list[tuple[int, list[int]]]) -> list[tuple]:
        automaton = self._automaton
        name_matches = []
        notice_matches = defaultdict(list)
        for offset, tokens in segments:
            statistics = [*automaton.matching_statistics(tokens), (INITIAL_STATE, 0)]
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise(statistics), offset + 1
            ):
                for suffix_state, suffix_length in self._suffixes(state, length):
                    min_length = automaton.longest[automaton.link[suffix_state]] + 1
                    for template_id in self._names_at[suffix_state]:
                        if (
                            min_length
                            <= (name_length := self._sizes[template_id])
                            <= suffix_length
                        ):
                            name_matches.append(
                                (
                                    template_id,
                                    _MatchChain(
                                        name_length, end - name_length, end, name_length
                                    ),
                                )
                            )
                    if suffix_length >= self._min_match and next_length <= length:
                        for template_id, template_end in automaton.ends[suffix_state]:
                            if not self._templates[template_id].whole:
                                notice_matches[template_id].append(
                                    _MatchChain(
                                        suffix_length,
                                        end - suffix_length,
                                        end,
                                        template_end,
                                    )
                                )
        notices = [
            (template_id, chain)
            for template_id, matches in notice_matches.items()
            for chain in self._chains(matches)
        ]
        return sorted(
            (
                chain.start,
                chain.end - 1,
                template_id,
                self._templates[template_id].label,
                chain.covered / self._sizes[template_id],
            )
            for template_id, chain in [*name_matches, *self._best_claims(notices)]
        )

    def _suffixes(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Follow suffix links, yielding (state, length) for a match and each shorter suffix with more occurrences."""
        while state != INITIAL_STATE:
            yield state, length
            state = self._automaton.link[state]
            length = self._automaton.longest[state]

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each of one template's `matches`, which must be sorted by end position."""
        chains: list[_MatchChain] = []
        for match in matches:
            best = match
            for previous in reversed(chains):
                if match.start - previous.end > self._max_gap:
                    break
                template_advance = match.template_end - previous.template_end
                gain = min(match.covered, match.end - previous.end, template_advance)
                if (
                    gain > 0
                    and template_advance - match.covered <= self._max_gap
                    and previous.covered + gain > best.covered
                ):
                    best = match._replace(
                        covered=previous.covered + gain, start=previous.start
                    )
            chains.append(best)
        return chains

    def _best_claims(
        self, notices: list[tuple[int, _MatchChain]]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Greedily select chains by most matched words, skipping any that overlap earlier selections by half or more."""
        used_positions: set[int] = set()
        for template_id, chain in sorted(
            notices,
            key=lambda notice: (-notice[1].covered, self._sizes[notice[0]], notice),
        ):
            positions = range(chain.start, chain.end)
            if 2 * len(used_positions.intersection(positions)) < len(positions):
                used_positions.update(positions)
                yield template_id, chain
