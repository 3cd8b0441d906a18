import math
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from flightspark.llm.classifier import (
    NUM_STATISTICS,
    NUM_WORD_FEATURES,
    train_classifier,
)
from flightspark.llm.factorization import (
    FACTOR_PENALTY,
    WEIGHT_PENALTY,
    FactorizationMachine,
    SparseMatrix,
    fit_factorization_machine,
)
from flightspark.llm.texts import WHITESPACE_LOWER_TABLE, Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    split_on_whitespace,
)


def to_sparse(dense):
    rows, features = np.nonzero(dense)
    return SparseMatrix(len(dense), rows, features, dense[rows, features])


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def reference_score(classifier, text):
    """Score a text by computing its features naively and summing all pairwise interactions explicitly."""
    words = split_on_whitespace(text)
    content = text or ""
    counts = Counter(
        (
            Words.of(pa.array([text or ""]), WHITESPACE_LOWER_TABLE).hashes
            % NUM_WORD_FEATURES
        ).tolist()
    )
    num_words = max(len(words), 1)
    num_bytes = max(len(content.encode()), 1)
    ratios = [
        len(counts) / num_words,
        sum(n * (n - 1) for n in counts.values()) / num_words**2,
    ]
    ratios.append(
        sum(word == next_word for word, next_word in pairwise(words)) / num_words
    )
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,",
        set(string.punctuation) - set(".,"),
        "\n",
    )
    ratios += [
        sum(map(content.count, char_class)) / num_bytes for char_class in char_classes
    ]
    statistics = np.array(
        [math.log(num_words), math.log(num_bytes / num_words), *np.sqrt(ratios)]
    )
    standardized = np.clip((statistics - classifier.center) / classifier.scale, -4, 4)
    values = np.array(
        [*(math.sqrt(n / num_words) for n in counts.values()), *standardized]
    )
    features = [*counts, *range(NUM_WORD_FEATURES, NUM_WORD_FEATURES + NUM_STATISTICS)]
    model = classifier.machine
    vectors = model.factors[:, features] * values
    interactions = sum(
        (vectors[:, i] @ vectors[:, :i]).sum() for i in range(len(features))
    )
    return 1 / (
        1 + math.exp(-(model.bias[0] + model.weights[features] @ values + interactions))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=4), rng.normal(size=(2, 4))
    )
    matrix = to_sparse(rng.normal(size=(9, 4)) * rng.integers(0, 2, (9, 4)))
    labels = rng.integers(0, 2, 9)

    def compute_loss():
        likelihoods = np.abs(1 - labels - model.probabilities(matrix))
        penalty = (
            WEIGHT_PENALTY * np.square(model.weights).sum()
            + FACTOR_PENALTY * np.square(model.factors).sum()
        )
        return penalty / 2 - np.log(likelihoods).mean()

    base_loss, epsilon = compute_loss(), 1e-7
    for params, gradient in zip(
        (model.bias, model.weights, model.factors), model.gradients(matrix, labels)
    ):
        for index in np.ndindex(params.shape):
            params[index] += epsilon
            assert (compute_loss() - base_loss) / epsilon == pytest.approx(
                gradient[index], abs=1e-6
            )
            params[index] -= epsilon


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    dense = rng.normal(size=(20, 6)) * rng.integers(0, 2, (20, 6))
    vectors = model.factors.T
    interactions = sum(
        vectors[i] @ vectors[j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(6), 2)
    )
    expected = 1 / (1 + np.exp(-(0.3 + dense @ model.weights + interactions)))
    assert model.probabilities(to_sparse(dense)) == pytest.approx(expected)


def test_interactions_learn_xor():
    x1, x2 = np.random.default_rng(1).integers(0, 2, (2, 1000))
    dense = np.column_stack([x1, 1 - x1, x2, 1 - x2]).astype(float)
    model = fit_factorization_machine(
        lambda rows: to_sparse(dense[rows]),
        x1 ^ x2,
        features=4,
        rank=4,
        epochs=30,
        seed=0,
    )
    assert ((model.probabilities(to_sparse(dense)) > 0.5) == x1 ^ x2).all()


def test_classifies_held_out_documents_using_words_structure_and_metadata(spark):
    def make_example(index):
        """Generate a labeled example. Negatives are all-caps text, spam vocabulary, or good text from a bad channel."""
        text = generate_text(40 + index % 50, index)
        spam = generate_text(
            40 + index % 50, index, "bu yi tn ow ch ea pd il sx ve".split()
        )
        negatives = [
            (text.upper().replace(" ", "!! "), "web", 0),
            (spam, "web", 0),
            (text, "ads", 0),
        ]
        return (
            negatives[index % 6]
            if index % 6 < 3
            else (text, "web" if index % 4 else None, 1)
        )

    texts, channels, true_labels = zip(*map(make_example, range(900)))
    edge_cases = [*EDGE_CASE_TEXTS, generate_text(50_000, 1)]
    rows = [*enumerate(texts), (0, texts[0]), *((None, text) for text in edge_cases)]
    docs = make_corpus(
        spark, rows, channel=[*channels, channels[0], *[None] * len(edge_cases)]
    )
    labels = make_labels_df(
        spark, [*enumerate(true_labels[:700]), (3, 1), (4, None), (None, 0), (5000, 1)]
    )

    def train_and_score(train_docs):
        classifier = train_classifier(
            train_docs, labels, metadata=["channel"], sample_rows=600
        )
        return np.array(docs.select(classifier.score(docs)).collect()).ravel()

    scores = train_and_score(docs)
    assert ((scores[700:900] >= 0.5) == true_labels[700:]).mean() > 0.97
    assert (
        ((scores >= 0) & (scores <= 1)).all()
        and scores[0] == scores[900]
        and scores[901] == scores[902]
    )
    assert (train_and_score(docs.repartition(5)) == scores).all()


def test_all_scores_are_one_half_without_labels(spark):
    docs = make_corpus(spark, enumerate(EDGE_CASE_TEXTS))
    empty_docs = make_corpus(spark, [])
    classifier = train_classifier(empty_docs, make_labels_df(spark, []))
    assert set(docs.select(classifier.score(docs)).collect()) == {(0.5,)}
    assert empty_docs.select(classifier.score(empty_docs)).collect() == []
