import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from flightspark.llm import kneser_ney
from flightspark.llm.quality_rules import evaluate_quality, compute_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    split_on_whitespace,
)

OTHER_SYLLABLES = "zü bra gex dwi hov cyß".split()


def plain_measures(text):
    words = split_on_whitespace(text, lower=False)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aA  \n\n\ré# \x00", max_size=40), max_size=5))
@example(
    [
        *EDGE_CASE_TEXTS[1:],
        "a a a",
        "a a a a",
        "a b a b a",
        "long-word-one long-word-two\nlong-word-one long-word-twO",
    ]
)
def test_text_metrics_match_reference(texts):
    assert list(zip(*compute_text_metrics(pa.array(texts, pa.string())))) == list(
        map(plain_measures, texts)
    )


def byte_ngrams(text, order):
    padded = b"\xff" * (order - 1) + text.encode() + b"\xfe"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_perplexity(train_texts, text, order):
    counts = {
        order: Counter(
            ngram
            for train_text in train_texts
            for ngram in byte_ngrams(train_text, order)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    query_ngrams = byte_ngrams(text, order)
    probabilities = [1 / 255] * len(query_ngrams)
    for size in range(1, order + 1):
        n = Counter(counts[size].values())
        discounts = [0.0]
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1] + n[2]
                else 0
            )
            discounts.append(estimate if estimate > 0 else k / 2)
        counts_by_context = defaultdict(list)
        for ngram, count in counts[size].items():
            counts_by_context[ngram[:-1]].append(count)
        for i, ngram in enumerate(query_ngrams):
            if context_counts := counts_by_context[ngram[-size:-1]]:
                count = counts[size][ngram[-size:]]
                backoff_mass = sum(discounts[min(c, 3)] for c in context_counts)
                probabilities[i] = (
                    count - discounts[min(count, 3)] + backoff_mass * probabilities[i]
                ) / sum(context_counts)
    return math.exp(-sum(map(math.log, probabilities)) / len(query_ngrams))


def fit_language_model(spark, texts_by_language, **options):
    languages = pa.array(
        [language for language, texts in texts_by_language.items() for _ in texts]
    )
    counts = kneser_ney.count_ngrams(
        languages, pa.array(sum(texts_by_language.values(), [])), 4
    )
    table = pa.concat_tables(
        pa.table(columns, ["language", "ngram", "uses"]) for columns in counts
    )
    return kneser_ney.estimate_model(spark.createDataFrame(table), 4, **options)


def perplexities(spark, model, eval_rows):
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(eval_rows)],
        "n long, language string, text string",
    )
    scored_df = model.perplexities(
        docs_df.coalesce(2), ["language"], lambda batch: [batch["n"]], "n long"
    )
    return [row.perplexity for row in sorted(scored_df.collect())]


@pytest.mark.parametrize("head_ngrams", [0, 200, kneser_ney.MAX_HEAD_NGRAMS])
def test_perplexities_match_reference_kneser_ney(spark, head_ngrams):
    train_texts = {
        "aa": [generate_text(40, seed) for seed in range(8)],
        "bb": [generate_text(90, 1, OTHER_SYLLABLES), ""],
    }
    eval_rows = [
        (language, text)
        for text in [generate_text(30, 50), *EDGE_CASE_TEXTS[1:7]]
        for language in train_texts
    ]
    actual = perplexities(
        spark,
        fit_language_model(spark, train_texts, head_ngrams=head_ngrams),
        [*eval_rows, ("unseen", "text")],
    )
    expected = [
        reference_perplexity(train_texts[language], text, 4)
        for language, text in eval_rows
    ]
    assert actual == pytest.approx([*expected, 255], rel=1e-5)


def test_singleton_ngrams_are_not_pruned_in_large_corpus(spark):
    train_texts = ["up and down " * 200_000, "quixotic"]
    actual = perplexities(
        spark, fit_language_model(spark, {"aa": train_texts}), [("aa", "quixotic")]
    )
    assert actual == pytest.approx(
        [reference_perplexity(train_texts, "quixotic", 4)], rel=1e-5
    )


def test_head_size_is_bounded_and_probabilities_sum_to_one(spark):
    model = fit_language_model(spark, {"aa": [generate_text(2000, 1)]}, head_ngrams=200)
    hashes = model.head.own.hashes
    assert (
        20 < len(hashes) <= 200 < model.table.count()
        and (hashes[1:] > hashes[:-1]).all()
    )
    contexts = (b" ka", b"kal", b"zzz", b"\xff\xff\xff")
    query_rows = [
        ("aa", int.from_bytes(context + bytes([next_byte]), "little"))
        for context in contexts
        for next_byte in range(255)
    ]
    probabilities_df = model.probabilities(
        spark.createDataFrame(query_rows, "language string, asked long")
    )
    totals = (
        probabilities_df.groupBy(probabilities_df["asked"] % 2**24)
        .sum("probability")
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx(
        [1] * len(contexts), rel=1e-5
    )


def test_perplexity_bounds_are_computed_per_language(spark):
    clean = [("aa", generate_text(60 + seed, seed)) for seed in range(60)] + [
        ("aa", generate_text(50, 1)),
        ("aa", generate_text(20_000, 99)),
    ]
    clean += [(None, generate_text(80, seed, OTHER_SYLLABLES)) for seed in range(30)]
    # Synthetic outliers: symbol-heavy text, a mislabeled language, and text with abnormally low perplexity.
    outliers = [
        ("aa", generate_text(80, 1).replace(" ", " | ")),
        ("aa", generate_text(80, 1, OTHER_SYLLABLES)),
    ]
    outliers += [
        ("aa", " ".join("m" * size for size in range(30, 90 + extra_words)))
        for extra_words in range(8)
    ]
    outliers += [("only symbols", "# ".join(map(str, range(60))))]
    rule_failures = [
        ("aa", generate_text(49, 1)),
        ("aa", "again and again " * 40),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    languages, texts = zip(*clean, *outliers, *rule_failures, clean[0])
    doc_ids = [*range(len(texts) - 1), 0]
    results = evaluate_quality(
        make_corpus(spark, zip(doc_ids, texts), lang=languages)
    ).collect()

    expected = (
        [(False, True)] * len(clean)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(rule_failures)
    )
    assert sorted((row.doc_id, row.base_failed, row.kept) for row in results) == [
        (i, *expected[i]) for i in sorted(doc_ids)
    ]
    symbol_heavy, mislabeled, predictable = (
        next(row for row in results if row.doc_id == len(clean) + n) for n in range(3)
    )
    assert (
        min(symbol_heavy.perplexity, mislabeled.perplexity)
        > symbol_heavy.upper_band
        > predictable.lower_band
        > predictable.perplexity
    )


def generate_gibberish(seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(200)
    )


def test_rejects_gibberish_and_keeps_clean_text_with_rare_or_missing_language_tag(
    spark,
):
    clean = [("aa", generate_text(120, seed)) for seed in range(40)]
    clean += [("bb", generate_text(120, seed, OTHER_SYLLABLES)) for seed in range(25)]
    clean += [
        ("xx", generate_text(120, 77)),
        ("yy", generate_text(120, 78, OTHER_SYLLABLES)),
        (None, generate_text(120, 79)),
    ]
    gibberish = [
        (language, generate_gibberish(seed))
        for seed, language in enumerate(["aa", "xx", "zz", None, None])
    ]
    gibberish += [("copies", generate_gibberish(9))] * 30
    languages, texts = zip(*clean, *gibberish)
    results_df = evaluate_quality(
        make_corpus(spark, enumerate(texts), lang=languages)
    ).orderBy("doc_id")
    assert [row.kept for row in results_df.collect()] == [True] * len(clean) + [
        False
    ] * len(gibberish)


def test_untagged_corpus_is_treated_as_one_language_with_iqr_bounds(spark):
    texts = [
        *(generate_text(80 + seed, seed) for seed in range(30)),
        generate_gibberish(1),
        None,
    ]
    docs_df = make_corpus(spark, enumerate(texts)).drop("lang")
    results = evaluate_quality(docs_df).orderBy("doc_id").collect()
    doc_folds = [
        fold
        for (fold,) in docs_df.orderBy("doc_id")
        .selectExpr("xxhash64(text) < 0")
        .collect()
    ]
    texts_by_fold = [
        [text for text, doc_fold in zip(texts[:-1], doc_folds) if doc_fold == fold]
        for fold in (False, True)
    ]
    log_perplexities = [
        sum(
            math.log(reference_perplexity(train_texts, text, 5))
            for train_texts in texts_by_fold
        )
        / 2
        for text in texts[:-1]
    ]
    q1, q3 = np.percentile(np.round(log_perplexities, 3), [25, 75])
    margin = max(3 * (q3 - q1), math.log(1.75))
    for row, log_perplexity in zip(results, log_perplexities):
        expected = np.exp([log_perplexity, q1 - margin, q3 + margin])
        assert (row.perplexity, row.lower_band, row.upper_band) == pytest.approx(
            expected, rel=1e-3
        )
    assert [row.kept for row in results] == [True] * 30 + [False, False]


def test_empty_input_returns_no_quality_results(spark):
    assert evaluate_quality(make_corpus(spark, [])).collect() == []
