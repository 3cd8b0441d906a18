from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from flightspark.llm.bins import best_fit_decreasing, fix_dominating_bins, plan_bins
from flightspark.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checksum,
    make_corpus,
    generate_text,
    reference_token_ids,
)

BIN_CAPACITY = 30


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        [size for size, count in content for _ in range(count)]
        for num_bins, content in patterns
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(items: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not items:
        return len(rooms)
    placements = [
        (*rooms[:i], free_space - items[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= items[0]
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(placement)))
        for placement in [*placements, (*rooms, BIN_CAPACITY - items[0])]
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(1, BIN_CAPACITY), max_size=9)
    | st.lists(st.integers(7, 16), max_size=10)
)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining_counts = fix_dominating_bins(Counter(items), BIN_CAPACITY)
    remaining_items = tuple(Counter(remaining_counts).elements())
    assert sorted(
        sum(expand_bin_patterns(fixed_patterns), list(remaining_items))
    ) == sorted(items)
    assert all(
        sum(content) <= BIN_CAPACITY for content in expand_bin_patterns(fixed_patterns)
    )
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        remaining_items
    ) == fewest_bins(tuple(sorted(items)))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, BIN_CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    bin_loads = []
    for item in sorted(items, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + item <= BIN_CAPACITY), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + item)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(items), BIN_CAPACITY)))
    ) == sorted(bin_loads)


def test_fixes_dominating_triple_and_handles_large_counts():
    assert expand_bin_patterns(
        fix_dominating_bins({14: 1, 9: 1, 7: 1}, BIN_CAPACITY)[0]
    ) == [[14, 9, 7]]
    assert (
        sum(
            num_bins
            for num_bins, _ in plan_bins({20: 10**12, 10: 4 * 10**12}, BIN_CAPACITY)
        )
        == 2 * 10**12
    )


def test_sequences_contain_each_piece_once_without_gaps(spark, byte_tokenizer):
    boundary_texts = {50: " a" * 31, 51: " a" * 32, 52: " a" * 63}
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(5000, 1)]),
        *boundary_texts.items(),
        (None, "no id"),
        *[(60, "a copy")] * 40,
    ]
    packed_df = pack_documents(
        make_corpus(spark, rows), byte_tokenizer, end_id=2, capacity=32, with_ids=True
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(byte_tokenizer, text), 2]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -32))):
            start = max(0, end - 32)
            expected[
                doc_id, piece, start, end - start, checksum(token_ids[start:end])
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    for piece in pieces:
        assert (
            checksum(
                sequences[piece.sequence_id].input_ids[piece.offset :][: piece.length]
            )
            == piece.ids_crc32
        )
    assert max(len(sequence.input_ids) for sequence in sequences.values()) == 32
    assert len(sequences) <= sum(piece.length for piece in pieces) / 32 + 2


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert (
        pack_documents(
            make_corpus(spark, []), byte_tokenizer, end_id=2, capacity=32
        ).collect()
        == []
    )
