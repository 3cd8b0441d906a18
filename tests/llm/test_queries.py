"""Test the built-in corpus queries and the pipeline on the sample data."""

import math
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightspark.llm import queries, queries_sql
from flightspark.llm.corpus import Workspace
from flightspark.llm.jaccard import linked_groups
from flightspark.sources import folders
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    checksum,
    make_corpus,
    split_on_whitespace,
    read_document_texts,
    reference_token_ids,
)
from tests.support import assert_same_rows, index_by_key, connect

REFERENCE_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data, query):
    assert_same_rows(
        query(spark, data), connect(data).sql(REFERENCE_SQL[query]).to_arrow_table()
    )


def test_near_duplicates_and_link_counts_match_reference_sql(spark, data):
    expected = connect(data).sql(queries_sql.LINKED_GROUPS).to_arrow_table()
    assert_same_rows(
        linked_groups(queries.read_input(spark, data, "documents")), expected
    )
    actual = queries.near_duplicates(spark, data).collect()
    assert sorted((*row[:3], row.partner_id is not None) for row in actual) == sorted(
        (row["doc_id"], row["n_shingles"], row["component_id"], row["n_links"] > 0)
        for row in expected.to_pylist()
    )


def test_counts_all_links_within_each_group(spark):
    words = [f"w{n}" for n in range(80)]
    texts = [
        *(" ".join(words[start : start + 60]) for start in (0, 0, 2, 4, 10)),
        "something else",
        "",
        None,
    ]
    actual = sorted(linked_groups(make_corpus(spark, enumerate(texts))).collect())
    assert [row.component_id for row in actual] == [0, 0, 0, 0, 0, 5, 6, 7]
    assert [row.n_links for row in actual] == [3, 3, 3, 4, 1, 0, 0, 0]


def test_license_scan_labels_known_phrases(spark, data):
    expected_labels = {
        "GNU General Public License": ("gpl", "gpl"),
        "Apache License": ("apache", "apache"),
        "MIT License": ("mit", "mit"),
        "CC BY-NC": ("cc-by", "cc-by,cc-by-nc"),
        "All rights reserved": ("", "all-rights-reserved"),
    }
    scan_results = index_by_key(queries.license_scan(spark, data), "doc_id")
    texts = read_document_texts(data)
    for phrase, labels in expected_labels.items():
        rows = [
            scan_results[doc_id] for doc_id, text in texts.items() if phrase in text
        ]
        assert {(row["base_labels"], row["labels"]) for row in rows} == {labels}
    assert all(
        (row["n_base"] > 0) == (row["first_word"] is not None)
        for row in scan_results.values()
    )


def test_token_queries_match_reference_tokenizer(
    spark, small_data, byte_tokenizer, word_tokenizer
):
    texts = dict(sorted(read_document_texts(small_data).items()))
    token_counts = {
        doc_id: len(reference_token_ids(byte_tokenizer, text))
        for doc_id, text in texts.items()
    }
    actual_counts = queries.token_counts(spark, small_data).collect()
    assert sorted(actual_counts) == [
        (i, len(texts[i].encode()), count, count > 512)
        for i, count in token_counts.items()
    ]

    pieces = queries.packed_pieces(spark, small_data).collect()
    total_tokens = sum(token_counts.values()) + len(token_counts)
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.05 * total_tokens / 1024

    tokenized_docs = [
        [*reference_token_ids(word_tokenizer, text), 1] for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, tokenized_docs), initial=0),
        map(len, tokenized_docs),
        map(checksum, tokenized_docs),
    )
    assert sorted(queries.token_file_index(spark, small_data).collect()) == list(
        expected
    )


def test_suffix_tree_outperforms_exact_unigram_baseline_on_held_out_documents(
    spark, data
):
    tokens = {
        doc_id: [*split_on_whitespace(text), None]
        for doc_id, text in read_document_texts(data).items()
    }
    train_counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id) != 1
        for token in tokens[doc_id]
    )
    total_tokens = train_counts.total()
    scored_rows = queries.language_model_scores(spark, data).collect()
    assert len(scored_rows) == len(tokens)
    for row in scored_rows:
        frequencies = [train_counts[token] for token in tokens[row.doc_id]]
        baseline_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(train_counts) + 1)))
            for count in frequencies
        )
        assert row[1:6] == (
            assign_fold(row.doc_id) == 1,
            len(frequencies),
            sum(map(bool, frequencies)),
            total_tokens,
            pytest.approx(baseline_score),
        )
    gains = [row.score - row.base_score for row in scored_rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_classifier_and_rule_filters_match_quality_labels(spark, data):
    labels = {row["doc_id"]: row["quality"] for row in stored(data, "labels")}
    scored_rows = [
        row
        for row in queries.quality_scores(spark, data).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert all(assign_fold(row.doc_id) == 0 for row in scored_rows)
    assert sum(row.predicted == labels[row.doc_id] for row in scored_rows) > 0.97 * len(
        scored_rows
    )
    rule_results = [
        row
        for row in queries.quality_verdicts(spark, data).collect()
        if not row.base_failed
    ]
    rule_results = [row for row in rule_results if row.doc_id in labels]
    assert sum(row.kept == labels[row.doc_id] for row in rule_results) > 0.99 * len(
        rule_results
    )


def test_each_pipeline_stage_drops_expected_documents(spark, small_data):
    high_quality_ids = {
        row["doc_id"] for row in stored(small_data, "labels") if row["quality"]
    }
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in stored(small_data, "documents")
    ]
    words = [
        word
        for doc_id, text, lang in rows
        if doc_id in high_quality_ids and lang == "en"
        for word in text.split()
    ][::-3]
    clean_text = " ".join(words[:300])
    other_text = " ".join(words[300:600])
    # Synthetic cases: clean, low-quality and too-short texts, an exact and a near duplicate, and benchmark contamination.
    injected_texts = [
        clean_text,
        other_text.replace(" ", "$$$ "),
        " ".join(words[:40]),
        clean_text,
        f"{clean_text} the end",
    ]
    injected_texts.append(f"{other_text} {stored(small_data, 'benchmark')[0]['text']}")
    rows += [
        (doc_id, text, "en")
        for doc_id, text in [
            *enumerate(injected_texts, 1000),
            (1000, clean_text),
            (None, other_text),
        ]
    ]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 500)]

    source_df = docs_df = make_corpus(spark, rows, lang=[lang for _, _, lang in rows])
    remaining_ids = set(range(1000, 1006))
    with Workspace(spark) as workspace:
        for (_, stage), dropped_ids in zip(
            corpus_pipeline.STAGES,
            [{1001}, {1002}, {1003, 1004}, {1005}, set()],
            strict=True,
        ):
            assert docs_df.dtypes == source_df.dtypes
            docs_df = workspace.stage(stage(spark, docs_df, small_data))
            remaining_ids -= dropped_ids
            assert {
                row.doc_id for row in docs_df.filter("doc_id >= 1000").collect()
            } == remaining_ids
        first_piece_counts = Counter(
            row.doc_id for row in docs_df.filter("piece = 0").collect()
        )
    assert set(first_piece_counts.values()) == {1} and len(
        high_quality_ids & set(first_piece_counts)
    ) > 0.7 * len(high_quality_ids)


def test_write_sequences_includes_all_pieces_and_cleans_up_staging_tables(
    spark, small_data, tmp_path, byte_tokenizer, monkeypatch
):
    shared_dir = tmp_path / "shared"
    texts = read_document_texts(small_data)
    folders.shared_folder(spark)
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(shared_dir))
    corpus_pipeline.write_sequences(spark, small_data, str(tmp_path))
    assert shared_dir.exists() and not list(shared_dir.rglob("*.parquet"))

    sequences = index_by_key(pq.read_table(tmp_path / "sequences"), "sequence_id")
    pieces = pq.read_table(tmp_path / "pieces").to_pylist()
    assert (
        sum(piece["length"] for piece in pieces)
        == sum(len(row["input_ids"]) for row in sequences.values())
        > 0
    )
    for piece in pieces:
        token_ids = sequences[piece["sequence_id"]]["input_ids"][piece["offset"] :][
            : piece["length"]
        ]
        assert (
            token_ids
            == [*reference_token_ids(byte_tokenizer, texts[piece["doc_id"]]), 2][
                piece["start"] :
            ][: piece["length"]]
        )
        assert checksum(token_ids) == piece["ids_crc32"]


def test_pipeline_handles_empty_tables(spark, small_data, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_data}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
