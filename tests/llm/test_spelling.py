import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode

from flightspark.llm.corpus import Workspace
from flightspark.llm.fm_index import LEFT, RIGHT, WordIndex
from flightspark.llm.spelling import (
    _assign_blocking_keys,
    group_spellings,
    extract_words,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(counts, ratio):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w in sorted(counts)
    ]


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.withColumn("root", explode(array_repeat("n", col("n"))))


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.text("ab\0é😀", min_size=1, max_size=5), min_size=1, max_size=60, unique=True
    )
)
def test_index_finds_each_substitution_and_deletion_once_in_either_direction(words):
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    lengths = np.array(list(map(len, words)))
    expected = [
        (i, j)
        for i, j in permutations(word_ids, 2)
        if lengths[i] >= lengths[j] and is_one_edit_apart(words[i], words[j])
    ]
    for direction in (LEFT, RIGHT):
        left_matches = index.one_edit_away(
            word_ids, 0 * lengths, lengths // 2 - 1, direction
        )
        right_matches = index.one_edit_away(
            word_ids, lengths // 2, lengths - 1, -direction
        )
        assert sorted([*zip(*left_matches), *zip(*right_matches)]) == expected


@pytest.mark.parametrize("shard_letters", [2**18, 60])
def test_spelling_groups_match_brute_force_reference(spark, shard_letters):
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉ", k=rng.randint(1, 7))) for _ in range(500)]
    words += [
        "sharedhalf" + "".join(rng.choices("xy", k=rng.randint(6, 8)))
        for _ in range(200)
    ]
    words += ["", "q" * 700, "q" * 701, "q" * 350 + "r" + "q" * 349]
    counts = {word: rng.choice([1, 2, 2, 4, 8, 8, 16, 32, 64]) for word in words}
    groups_df = group_spellings(
        make_occurrences_df(spark, {**counts, None: 9}), 0, 2, 2, shard_letters
    )
    assert sorted(groups_df.collect()) == reference_spelling_groups(
        {word: n for word, n in counts.items() if n >= 2}, 2
    )


def test_chained_variants_resolve_to_root_spelling(spark):
    counts = {"b" * n + "a" * (9 - n): 2**n for n in range(10)}
    groups_df = group_spellings(
        make_occurrences_df(spark, counts), min_count=1, ratio=2
    )
    assert {row.root for row in groups_df.collect()} == {"b" * 9}


def test_blocking_keys_bound_block_size_for_words_with_shared_prefix(spark):
    words = [
        ("commonhalf" + "".join(letters), 5) for letters in product("ab", repeat=10)
    ]
    with Workspace(spark) as workspace:
        entries_df = _assign_blocking_keys(
            spark.createDataFrame(words, "word string, n long"), 1000, workspace
        )
        block_sizes_df = entries_df.groupBy("family").agg(
            F.sum("length").alias("letters")
        )
        assert block_sizes_df.agg(F.max("letters")).first()[
            0
        ] <= 1000 and entries_df.count() <= 8 * len(words)


def test_extract_words_returns_maximal_runs_of_latin_letters(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Spelling,SPELLING2ÉLÉPHANT short fiveĀletters a×b÷cd",
        "Repeated words " * 200_000,
    ]
    counts_df = (
        extract_words(make_corpus(spark, [*enumerate(texts), (None, "unnumbered")]))
        .groupBy("word")
        .count()
    )
    singleton_counts = Counter(
        [
            "stanbul",
            "startoftext",
            "x" * 3000,
            "ÉlÉphant",
            "letters",
            "a×b÷cd",
            "unnumbered",
        ]
    )
    assert dict(counts_df.collect()) == {
        **singleton_counts,
        "endoftext": 2,
        "spelling": 2,
        "repeated": 200_000,
    }


def test_empty_corpus_returns_no_spelling_groups(spark):
    assert group_spellings(extract_words(make_corpus(spark, []))).collect() == []
