import math
import random
from collections import Counter, defaultdict

import pytest

from flightspark.llm import lookups
from flightspark.llm.suffix_tree import train_suffix_tree
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, split_on_whitespace

END_TOKEN = None


class ReferenceSuffixTree:
    """Pure-Python reference suffix tree model, backed by dictionaries keyed by word tuples."""

    def __init__(self, texts, depth, min_divergence):
        self.depth = depth
        self.next = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.next[context[start:]][token] += 1
        self.totals = {context: counts.total() for context, counts in self.next.items()}
        frequent_contexts = [
            context for context, total in self.totals.items() if total >= 8
        ]
        selected_contexts = [
            context
            for context in frequent_contexts
            if context and self.divergence(context) >= min_divergence
        ]
        self.tested = len(frequent_contexts) - 1
        self.states = {
            (),
            *(
                context[start:]
                for context in selected_contexts
                for start in range(len(context))
            ),
        }

    def events(self, text):
        tokens = [END_TOKEN, *split_on_whitespace(text), END_TOKEN]
        return [
            (tuple(tokens[max(0, i - self.depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, held_out_count=0):
        counts = self.next[context]
        total = self.totals[context]
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        return (
            max(counts[token] - held_out_count - 1, 0)
            + len(counts) * self.probability(context[1:], token)
        ) / total

    def divergence(self, context):
        counts = self.next[context]
        ratios = {
            token: self.probability(context, token, 1)
            / self.probability(context[1:], token)
            for token in counts
        }
        return (
            sum(counts[token] * math.log10(ratio) for token, ratio in ratios.items())
            / counts.total()
        )

    def state(self, context):
        return context if context in self.states else self.state(context[1:])

    def score(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.next[()] for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(
                math.log10(self.probability(self.state(context), token))
                for context, token in events
            ),
        )


def generate_phrases(count, seed):
    """Generate text that mixes random words with phrases whose last word depends on the first."""
    rng = random.Random(seed)
    choices = [
        "Red of the rose",
        "blue of the sky",
        "up and down",
        "in and out",
        *(f"w{n}" for n in range(12)),
    ]
    return " ".join(
        rng.choice(choices) if rng.random() < 0.9 else f"rare{rng.randrange(400)}"
        for _ in range(count)
    )


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_text(spark):
    train_texts = [
        *EDGE_CASE_TEXTS[:6],
        *(generate_phrases(60, seed) for seed in range(40)),
        generate_phrases(60, 0),
    ]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_divergence=0.01)
    tree = train_suffix_tree(make_corpus(spark, ((None, text) for text in train_texts)))
    assert (tree.tokens, tree.vocabulary) == (
        reference.next[()].total(),
        len(reference.next[()]),
    )
    contexts = tree.contexts.toPandas()
    assert Counter(contexts["depth"]) == Counter(
        len(state) for state in reference.states if state
    )
    assert contexts["depth"].max() == 3 and len(contexts) < reference.tested

    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[10],
        generate_phrases(80, 99),
        generate_phrases(5000, 98),
    ]
    for head_keys in (0, 30):
        scored_rows = sorted(
            tree.score(
                make_corpus(spark, [*enumerate(texts), (3, "one"), (None, "a")]),
                head_keys,
            ).collect()
        )
        assert [row[1:] for row in scored_rows] == [
            pytest.approx(reference.score(text)) for text in texts
        ]
    assert scored_rows[-1].score > 0.8 * scored_rows[-1].base_score


def test_min_context_count_is_eight_even_in_large_corpus(spark):
    train_texts = [
        *["up and down " * 5000] * 40,
        *["needle thread"] * 8,
        *["pin cushion"] * 7,
    ]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_divergence=0.01)
    assert ("needle",) in reference.states and ("pin",) not in reference.states
    tree = train_suffix_tree(make_corpus(spark, enumerate(train_texts)))
    texts = [
        "needle thread",
        "needle down",
        "pin cushion",
        "up and down",
        "needle thread up and down " * 100_000,
    ]
    scored_rows = sorted(tree.score(make_corpus(spark, enumerate(texts))).collect())
    assert [row[1:] for row in scored_rows] == [
        pytest.approx(reference.score(text)) for text in texts
    ]


def test_scores_stay_exact_when_filters_are_saturated(spark, monkeypatch):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 1)
    train_texts = [generate_phrases(60, seed) for seed in range(40)]
    reference = ReferenceSuffixTree(train_texts, depth=3, min_divergence=0.01)
    tree = train_suffix_tree(make_corpus(spark, enumerate(train_texts)))
    assert tree.contexts.count() == len(reference.states) - 1
    texts = [*EDGE_CASE_TEXTS, train_texts[10], generate_phrases(500, 98)]
    scored_rows = sorted(tree.score(make_corpus(spark, enumerate(texts)), 30).collect())
    assert [row[1:] for row in scored_rows] == [
        pytest.approx(reference.score(text)) for text in texts
    ]


def test_empty_training_corpus_leaves_all_tokens_out_of_vocabulary(spark):
    tree = train_suffix_tree(make_corpus(spark, []))
    assert tree.score(make_corpus(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert tree.score(make_corpus(spark, [])).collect() == []
