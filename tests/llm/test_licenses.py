from hypothesis import given, settings
from hypothesis import strategies as st

from flightspark.llm.automaton import SuffixAutomaton
from flightspark.llm.license_texts import NOTICES, LicenseTemplate
from flightspark.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_alphanumeric_words,
    make_corpus,
    generate_text,
)


def scan(spark, texts, **options):
    return scan_licenses(
        make_corpus(spark, ((7, text) for text in texts)), **options
    ).collect()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_return_longest_matches_and_all_end_positions(
    sequences, text
):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        matches = (
            text[start:end]
            for start in range(end)
            if any(text[start:end] in sequence for sequence in sequences)
        )
        match = next(matches, "")
        positions = [
            (i, offset)
            for i, sequence in enumerate(sequences)
            for offset in range(len(sequence) + 1)
        ]
        assert length == len(match)
        assert automaton.ends[state] == [
            (i, offset)
            for i, offset in positions
            if match and sequences[i][:offset].endswith(match)
        ]


def test_finds_all_license_name_matches_including_nested_ones(spark):
    templates = [
        LicenseTemplate(name, name, whole=True)
        for name in ("a b", "a b a", "b", "c a b a b")
    ]
    texts = ["A-b, a_B a", "a", "b a", "c a b a b a", "c a", "b", "aéb"]
    for text, row in zip(texts, scan(spark, texts, templates=templates)):
        words = split_alphanumeric_words(text)
        expected = [
            (start, label)
            for start in range(len(words))
            for label, _, _ in templates
            if words[start:][: len(label.split())] == label.split()
        ]
        assert sorted((span.first_word, span.label) for span in row.spans) == sorted(
            expected
        )


def test_edited_notice_matches_are_chained_into_one_span(spark):
    words = split_alphanumeric_words(NOTICES[0].text)
    edited_words = [
        *words[:20],
        "made",
        "up",
        "insert",
        *words[20:45],
        *words[52:70],
        "changed",
        *words[71:],
    ]
    texts = [
        f"{generate_text(30_000, 1)} {' '.join(edited_words)} {generate_text(9, 2)}",
        " ".join(words[:17]),
    ]
    texts += [
        f"{' '.join(words[:40])} {generate_text(21, 1)} {' '.join(words[40:])}",
        " ".join(words[44:] + words[:44]),
    ]
    edited_row, excerpt_row, long_gap_row, reordered_row = scan(spark, texts)
    assert [(span.first_word, span.last_word) for span in edited_row.spans] == [
        (30_000, 29_999 + len(edited_words))
    ]
    assert (edited_row.labels, edited_row.score) == (
        ["mit"],
        (len(words) - 8) / len(words),
    )
    assert (excerpt_row.labels, excerpt_row.score) == ([], 17 / len(words))
    assert all(
        len(row.spans) == 2 and row.labels == []
        for row in (long_gap_row, reordered_row)
    )


def test_labels_distinguish_similar_notices(spark):
    *single_notice_rows, combined_row = scan(
        spark,
        [*(notice.text for notice in NOTICES), f"{NOTICES[0].text} {NOTICES[3].text}"],
    )
    assert [(row.labels, row.score) for row in single_notice_rows] == [
        ([notice.label], 1.0) for notice in NOTICES
    ]
    assert combined_row.labels == ["lgpl", "mit"]


def test_edge_case_texts_and_empty_input_return_no_licenses(spark):
    assert scan(spark, EDGE_CASE_TEXTS) == [
        (7, len(split_alphanumeric_words(text)), [], [], 0.0)
        for text in EDGE_CASE_TEXTS
    ]
    assert scan(spark, [None]) == [(7, 0, [], [], 0.0)] and scan(spark, []) == []
