"""Test each built-in query against a reference implementation, and each pipeline stage, on a synthetic edge-case corpus."""

import random
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightspark.llm import queries
from flightspark.llm.classifier import train_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_alphanumeric_words,
    checksum,
    make_corpus,
    generate_text,
    reference_token_ids,
)
from tests.llm.test_classifier import make_labels_df, reference_score
from tests.llm.test_decontamination import search
from tests.llm.test_jaccard import assert_matches_brute_force
from tests.llm.test_quality_rules import generate_gibberish, plain_measures
from tests.llm.test_queries import assign_fold
from tests.llm.test_suffix_tree import ReferenceSuffixTree

BENCHMARK_ITEMS = [
    (10, generate_text(14, 1, ["qu", "zy"])),
    (9, generate_text(3, 2, ["wo", "xe"])),
]
LICENSE_NOTICE = (
    "MIT-License, (CC BY) gnu general public license; Apache\nLicense mit license"
)
LONG_WORDS = [generate_text(4, seed).replace(" ", "") for seed in range(300)]
# Exceeds every operator's chunk size and ends with a license notice and a leaked benchmark item.
LONG = " ".join(
    [
        *random.Random(1).choices(LONG_WORDS, k=210_000),
        LICENSE_NOTICE,
        BENCHMARK_ITEMS[0][1],
    ]
)
CLEAN_TEXTS = [generate_text(70 + seed, seed) for seed in range(30)]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} more",
    LICENSE_NOTICE,
    f"{BENCHMARK_ITEMS[1][1]}: {BENCHMARK_ITEMS[0][1].upper()}",
    generate_gibberish(1),
    LONG,
]
TEXTS = dict(enumerate([*EDGE_CASE_TEXTS, *CLEAN_TEXTS, *INJECTED_TEXTS]))
COPY, NEAR_COPY, _, LEAK, GIBBERISH, LONGEST = range(
    len(TEXTS) - len(INJECTED_TEXTS), len(TEXTS)
)
LABELS = [(doc_id, int(text in CLEAN_TEXTS)) for doc_id, text in TEXTS.items()]
PAGES = [*EDGE_CASE_TEXTS, LONG, "é" * 50, *EDGE_CASE_TEXTS, "é" * 50, LONG]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd_corpus")
    make_corpus(spark, TEXTS.items()).drop("lang").write.parquet(
        str(path / "documents.parquet")
    )
    pq.write_table(
        pa.table(list(zip(*LABELS)), ["doc_id", "quality"]), path / "labels.parquet"
    )
    pq.write_table(
        pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "text"]),
        path / "benchmark.parquet",
    )
    pages = {
        "page_id": range(len(PAGES)),
        "url": ["https://example.org/"] * len(PAGES),
        "html": PAGES,
    }
    pq.write_table(pa.table(pages), path / "pages.parquet")
    return str(path)


def test_license_scan(spark, folder):
    phrase_labels = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    for row, text in zip(
        sorted(queries.license_scan(spark, folder).collect()),
        TEXTS.values(),
        strict=True,
    ):
        words = split_alphanumeric_words(text)
        matches = {
            start: label
            for phrase, label in phrase_labels.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + len(phrase.split())] == phrase.split()
        }
        positions = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *positions,
            ",".join(sorted(set(matches.values()))),
        )


def test_near_duplicates(spark, folder):
    assert_matches_brute_force(queries.near_duplicates(spark, folder).collect(), TEXTS)


def test_token_queries(spark, folder, byte_tokenizer, word_tokenizer):
    tokenized_docs = [
        reference_token_ids(byte_tokenizer, text) for text in TEXTS.values()
    ]
    expected = [
        (i, len((TEXTS[i] or "").encode()), len(token_ids), len(token_ids) > 512)
        for i, token_ids in enumerate(tokenized_docs)
    ]
    assert sorted(queries.token_counts(spark, folder).collect()) == expected

    expected_pieces = []
    for doc_id, token_ids in enumerate([*token_ids, 2] for token_ids in tokenized_docs):
        end_offsets = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected_pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    checksum(token_ids[start:end]),
                )
            )
    assert (
        sorted(row[:5] for row in queries.packed_pieces(spark, folder).collect())
        == expected_pieces
    )

    tokenized_docs = [
        [*reference_token_ids(word_tokenizer, text), 1] for text in TEXTS.values()
    ]
    expected = zip(
        TEXTS,
        accumulate(map(len, tokenized_docs), initial=0),
        map(len, tokenized_docs),
        map(checksum, tokenized_docs),
    )
    assert sorted(queries.token_file_index(spark, folder).collect()) == list(expected)


def test_language_model_scores(spark, folder):
    reference_model = ReferenceSuffixTree(
        [text for doc_id, text in TEXTS.items() if assign_fold(doc_id) != 1],
        depth=3,
        min_divergence=0.01,
    )
    scored_rows = sorted(
        queries.language_model_scores(spark, folder)
        .drop("held_out", "train_tokens")
        .collect()
    )
    assert [row[1:] for row in scored_rows] == [
        pytest.approx(reference_model.score(text)) for text in TEXTS.values()
    ]


def test_quality_scores_and_classifier_filter_stage(spark, folder):
    docs_df = queries.read_input(spark, folder, "documents")
    classifier = train_classifier(
        docs_df,
        make_labels_df(
            spark, [label for label in LABELS if assign_fold(label[0]) != 0]
        ),
    )
    scores = [reference_score(classifier, text) for text in TEXTS.values()]
    expected = [
        (i, assign_fold(i) == 0, pytest.approx(score), score >= 0.3)
        for i, score in enumerate(scores)
    ]
    assert sorted(queries.quality_scores(spark, folder).collect()) == expected
    assert get_retained_doc_ids(corpus_pipeline.keep_classified, spark, folder) == {
        i for i in TEXTS if scores[i] >= 0.3
    }


def test_quality_verdicts_and_rule_filter_stage(spark, folder):
    results = sorted(queries.quality_verdicts(spark, folder).collect())
    expected_metrics = [plain_measures(text or "") for text in TEXTS.values()]
    assert [row[1:7] for row in results] == [
        (*metrics, metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        for metrics in expected_metrics
    ]
    retained_ids = {row.doc_id for row in results if row.kept}
    assert {
        doc_id for doc_id, label in LABELS if label
    } <= retained_ids and not retained_ids & {GIBBERISH, *range(len(EDGE_CASE_TEXTS))}
    assert (
        get_retained_doc_ids(corpus_pipeline.keep_by_rules, spark, folder)
        == retained_ids
    )


def test_archived_pages_resolve_revisit_records(spark, folder):
    payloads = [(html or "").encode() for html in PAGES]
    original_ids = [
        payloads.index(payload) if len(payload) >= 100 else page_id
        for page_id, payload in enumerate(payloads)
    ]
    assert sorted(queries.archived_pages(spark, folder).collect()) == [
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )
        for page_id, (payload, original_id) in enumerate(zip(payloads, original_ids))
    ]


def test_benchmark_contamination(spark, folder):
    for row, text in zip(
        sorted(queries.benchmark_contamination(spark, folder).collect()),
        TEXTS.values(),
        strict=True,
    ):
        matches, item_ids = search(text, BENCHMARK_ITEMS)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:] == (
            len(split_alphanumeric_words(text)),
            len(matches),
            len(item_ids),
            digest,
            bool(matches),
        )


def get_retained_doc_ids(stage, spark, data_dir) -> set[int]:
    return {
        row.doc_id
        for row in stage(
            spark, queries.read_input(spark, data_dir, "documents"), data_dir
        ).collect()
    }


def test_downstream_stages_handle_unfiltered_edge_case_texts(spark, folder):
    assert set(TEXTS) - get_retained_doc_ids(
        corpus_pipeline.drop_near_duplicates, spark, folder
    ) == {COPY, NEAR_COPY}
    assert set(TEXTS) - get_retained_doc_ids(
        corpus_pipeline.drop_contaminated, spark, folder
    ) == {LEAK, LONGEST}
    assert get_retained_doc_ids(corpus_pipeline.pack, spark, folder) == set(TEXTS)
