import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from flightspark.llm import jaccard
from flightspark.llm.components import find_connected_components
from flightspark.llm.corpus import Workspace
from flightspark.llm.jaccard import (
    _SimilarityIndex,
    count_links,
    near_duplicate_groups,
    find_similar_pairs,
    near_duplicate_groups_with_partners,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    split_on_whitespace,
)


def shingles(text, size):
    words = split_on_whitespace(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    pairs = combinations(sorted(shingle_sets.items()), 2)
    overlaps = ((i, j, len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs if a)
    return {
        (i, j): overlap
        for i, j, overlap, size_sum in overlaps
        if 100 * overlap >= threshold_percent * (size_sum - overlap)
    }


def roots(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def texts():
    """Near-duplicate clusters around the similarity threshold, a chain of sliding windows, and shared boilerplate."""
    rng = random.Random(5)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A  b\nc D",
        "a b c d e",
        generate_text(3000, 1),
        generate_text(2900, 1),
    ]
    for seed, num_copies in enumerate([70, 12, 12, 5, 3]):
        for _ in range(num_copies):
            words = generate_text(90, 10 + seed).split()[rng.choice([0, 0, 5, 12]) :]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["this", "that"])
            corpus.append(" ".join(words))
    corpus += [
        " ".join(generate_text(400, 2).split()[start : start + 60])
        for start in range(0, 150, 6)
    ]
    corpus += [
        f"{generate_text(40, 3)} {generate_text(rng.randint(1, 30), 100 + seed)}"
        for seed in range(110)
    ]
    corpus += [" ".join(map(str, range(size))) for size in (12, 14, 17)]
    return dict(zip(rng.sample(range(-100, 900), len(corpus)), corpus))


def test_near_duplicate_groups_match_brute_force(spark, texts):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    component_ids = roots(shingle_sets, brute_force_similar_pairs(shingle_sets, 80))
    docs_df = make_corpus(
        spark, [*texts.items(), *list(texts.items())[:30], (None, "one")]
    )
    assert sorted(near_duplicate_groups(docs_df).collect()) == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in sorted(shingle_sets)
    ]


def assert_matches_brute_force(rows, texts):
    """Assert that groups match an all-pairs comparison and that all linked documents, and no others, have a valid partner."""
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    links = brute_force_similar_pairs(shingle_sets, 80)
    component_ids = roots(shingle_sets, links)
    assert sorted(row[:3] for row in rows) == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in sorted(shingle_sets)
    ]
    matched_rows = [row for row in rows if row.partner_id is not None]
    assert {row.doc_id for row in matched_rows} == {
        doc_id for link in links for doc_id in link
    }
    assert all(
        links[tuple(sorted((row.doc_id, row.partner_id)))] == row.overlap
        for row in matched_rows
    )


def test_every_linked_document_has_a_partner_with_salted_ngrams(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "SALT_DOCUMENTS", 5)
    assert_matches_brute_force(
        near_duplicate_groups_with_partners(
            make_corpus(spark, texts.items())
        ).collect(),
        texts,
    )


def test_comparisons_scale_linearly_with_near_duplicates(spark):
    def count_comparisons(num_copies):
        words = generate_text(200, 1).split()
        texts = (
            " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
            for n in range(num_copies)
        )
        with Workspace(spark) as workspace:
            groups_df, links_df = _SimilarityIndex.build(
                make_corpus(spark, enumerate(texts)), 5, 80, workspace
            ).connect(workspace)
            assert groups_df.select("component_id").distinct().collect() == [(0,)]
            return links_df.count()

    assert count_comparisons(400) < 2.1 * count_comparisons(200)


def test_templated_texts_yield_few_candidates_and_no_false_negatives(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"w{i}{rng.choice('ab') * (i % 10 == 5)}" for i in range(400))
        for _ in range(300)
    ]
    with Workspace(spark) as workspace:
        index = _SimilarityIndex.build(
            make_corpus(spark, enumerate(texts)), 5, 80, workspace
        )
        candidates_df = workspace.stage(
            index.pairs_across(
                index.prefixes().withColumn("group", col("doc_id")), workspace
            )
        )
        links = {
            tuple(sorted(row[:2])): row.overlap
            for row in index.links_among(candidates_df).collect()
        }
        assert candidates_df.count() < 0.01 * 300 * 299 / 2
    assert (
        links
        == brute_force_similar_pairs(
            {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}, 80
        )
        != {}
    )


def test_similar_pairs_and_link_counts_match_brute_force(spark, texts):
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    leader_ids = {
        i: (
            min(j for j in shingle_sets if shingle_sets[j] == shingle_sets[i])
            if shingle_sets[i]
            else i
        )
        for i in shingle_sets
    }
    expected = brute_force_similar_pairs(shingle_sets, 70)
    links_df, members_df = find_similar_pairs(
        make_corpus(spark, texts.items()), words=3, percent=70
    )
    assert {row.doc_id: row.leader for row in members_df.collect()} == leader_ids
    assert sorted(row[:3] for row in links_df.collect()) == sorted(
        (i, j, overlap)
        for (i, j), overlap in expected.items()
        if leader_ids[i] == i and leader_ids[j] == j
    )
    assert dict(count_links(links_df, members_df).collect()) == {
        i: sum(i in pair for pair in expected) for i in shingle_sets
    }


def test_hot_key_candidates_use_skew_join(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(20_000)
    members_df = ids_df.selectExpr("id AS doc_id", "10 AS size", "id AS leader")
    ngrams_df = ids_df.selectExpr(
        "id AS doc_id", "0 AS fragment", "7 AS gram", "9L AS weight"
    )
    candidates_df = ids_df.filter("id > 0").selectExpr(
        "id AS left", "10 AS left_size", "0L AS right", "10 AS right_size"
    )
    with Workspace(spark) as workspace:
        overlaps_df = (
            _SimilarityIndex(members_df, workspace.stage(ngrams_df), 80)
            .links_among(workspace.stage(candidates_df))
            .groupBy("overlap")
            .count()
        )
        assert overlaps_df.collect() == [(9, 19_999)]
    assert "skew=true" in overlaps_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_connected_components_of_long_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((300, leaf) for leaf in range(200, 400)),
        (7, 6),
        (500, 500),
    ]
    with Workspace(spark) as workspace:
        actual = find_connected_components(
            workspace.stage(spark.createDataFrame(edges, "left long, right long")),
            workspace,
        ).collect()
    expected = roots({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
