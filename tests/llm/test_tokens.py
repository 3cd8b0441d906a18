import struct
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from flightspark.llm import tokens
from flightspark.llm.token_counts import count_tokens
from flightspark.llm.token_files import (
    TokenSequences,
    read_documents,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    reference_token_ids,
)

TEXT_FRAGMENTS = [
    *"aZ7'., !\"\n\t\réß \u0085  　᠎́\x1c語",
    *"İΣς#$ǅЖ",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
edge_case_text_lists = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=20),
    max_size=8,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pre_token_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_IDS", 500)
    path = tokens.resolve_tokenizer_path(name)
    encoder = tokens.Encoder(path, end_id=2)

    @settings(max_examples=300, deadline=None, database=None)
    @given(edge_case_text_lists)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*reference_token_ids(path, text), 2] for text in texts
        ]

    assert_matches_reference()


def test_rejects_tokenizer_that_depends_on_context_outside_pre_tokens(
    byte_tokenizer, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="depend on text beyond"):
        tokens.load_tokenizer(str(tmp_path / "prefixing.json"))


@pytest.mark.parametrize("head_keys", [0, 40])
def test_token_counts_are_exact_with_and_without_broadcast_pre_tokens(
    spark, byte_tokenizer, head_keys
):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1), "3", "3 3", "12"])
    )
    docs_df = make_corpus(
        spark, [*texts.items(), (3, "one"), (3, "a smaller text"), (None, "no id")]
    )
    count_rows = count_tokens(docs_df, byte_tokenizer, head_keys).collect()
    assert sorted(count_rows) == [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(byte_tokenizer, text)),
        )
        for doc_id, text in texts.items()
    ]


def test_token_files_round_trip_documents_and_support_random_access(
    spark, configured, word_tokenizer, tmp_path
):
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(20_000, 1)]),
        (40, "tie a"),
        (40, "tie b"),
        (40, "tie b"),
    ]
    rows += [(100 + i, generate_text(i, i)) for i in range(30)]
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        make_corpus(spark, reversed(rows)),
        output_dir,
        word_tokenizer,
        1,
        16,
        file_tokens=300,
    )

    expected_ids = [[*reference_token_ids(word_tokenizer, text), 1] for _, text in rows]
    start_offsets = accumulate(map(len, expected_ids), initial=0)
    assert read_documents(spark, output_dir).toArrow().sort_by("start").to_pylist() == [
        {"doc_id": doc_id, "start": start, "ids": struct.pack(f"<{len(ids)}I", *ids)}
        for (doc_id, _), start, ids in zip(rows, start_offsets, expected_ids)
    ]

    manifest_rows = manifest_df.collect()
    assert len(manifest_rows) > 3 and sum(
        row.documents for row in manifest_rows
    ) == len(rows)
    assert {path.name for path in (tmp_path / "token files").iterdir()} == {
        "manifest",
        *(row.file for row in manifest_rows),
    }
    sequences = TokenSequences(output_dir)
    assert len(sequences) == sum(-(-row.tokens // 16) for row in manifest_rows)
    assert all(len(ids) == len(mask) == 16 for ids, mask in sequences)
    assert np.concatenate(
        [ids[mask.to_pylist()] for ids, mask in sequences]
    ).tolist() == sum(expected_ids, [])
    allocated_bytes = pa.total_allocated_bytes()
    ids, _ = sequences[len(sequences) // 2]
    assert (
        ids.dtype == np.uint16
        and not ids.flags.owndata
        and pa.total_allocated_bytes() <= allocated_bytes
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, rows), output_dir, word_tokenizer, 1)


def test_empty_corpus_produces_no_counts_or_token_files(
    spark, word_tokenizer, tmp_path
):
    assert count_tokens(make_corpus(spark, []), word_tokenizer).collect() == []
    assert (
        write_token_files(
            make_corpus(spark, []), str(tmp_path), word_tokenizer, 1
        ).collect()
        == []
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert len(TokenSequences(str(tmp_path))) == 0
