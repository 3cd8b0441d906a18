import random

import pytest

from flightspark.llm.decontamination import contamination_report, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_alphanumeric_words,
    make_corpus,
    generate_text,
)


def make_benchmark_df(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def search(text, items):
    """Return the matched word indexes and benchmark item IDs using a brute-force n-gram search."""
    words = split_alphanumeric_words(text)
    matched_indexes = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_alphanumeric_words(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_indexes.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return sorted(matched_indexes), sorted(
        str(item_id) for item_id in matched_ids - {None}
    )


def get_matched_word_indexes(row):
    return [
        index
        for span in row.spans
        for index in range(span.first_word, span.last_word + 1)
    ]


def test_finds_items_of_any_length_at_any_position(spark):
    items = [
        (size, generate_text(size, size, ["qu", "zy", "wo"])) for size in range(1, 14)
    ]
    items += [
        (20, None),
        (21, " ?! "),
        (22, "École"),
        (None, "no id here"),
        (12, items[11][1]),
        (100, items[12][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE",
        "NO, id: HERE",
        f"{generate_text(20_000, 1)} {items[12][1]}",
    ]
    for _, item in items[:13]:
        texts += [
            item,
            f"{generate_text(7, 1)} {item.upper().replace(' ', ' - ')}, {generate_text(3, 2)}",
            item.rpartition(" ")[0],
        ]
    docs = make_corpus(spark, [*enumerate(texts), (11, texts[11]), (None, items[0][1])])
    report = sorted(
        contamination_report(docs, make_benchmark_df(spark, items)).collect()
    )
    assert [
        (row.n_words, get_matched_word_indexes(row), row.item_ids) for row in report
    ] == [(len(split_alphanumeric_words(text)), *search(text, items)) for text in texts]
    assert all(row.n_hit == len(get_matched_word_indexes(row)) for row in report)


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_hash_ties_do_not_drop_matches(spark, configured, broadcast_windows):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(2)
    items = [
        (item_id, " ".join(rng.choices("ab", [3, 1], k=14))) for item_id in range(8)
    ] + [(8, "a " * 10)]
    texts = [" ".join(rng.choices("ab", [3, 1], k=size)) for size in range(5, 80)]
    matches = find_contamination(
        make_corpus(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        10,
        5,
        broadcast_windows,
    )
    assert {
        row.doc_id: (get_matched_word_indexes(row), row.item_ids)
        for row in matches.collect()
    } == {
        doc_id: search(text, items)
        for doc_id, text in enumerate(texts)
        if search(text, items)[0]
    }
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_windows)
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        contamination_report(
            make_corpus(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert contamination_report(
        make_corpus(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect() == [(1, 2, [], [], 0)]
