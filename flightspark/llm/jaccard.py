"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

Shingles are ordered globally by ascending document frequency, and that order is partitioned into *fragments*. A
document's shingles in one fragment form a *segment*. The overlap of two documents is counted per fragment and summed.

Prefix filter: two documents are compared only if they share a shingle early enough in the order that their remaining
shingles could still reach the threshold. This has no false negatives and stops common boilerplate from pairing every
document that contains it.

Bitmap filter: each shared gram flips one bit of a document's *sketch*, so the Hamming distance between two sketches is
a lower bound on the symmetric difference of the sets. Templated texts below the threshold are still joined pairwise,
but this filter prunes nearly all such pairs inside the join, before they are shuffled or their overlaps are counted.

Each document is represented by its set of distinct shingles of `words` words, split on ASCII whitespace with A to Z
lowercased. A shorter document has a single shingle made of all its words. A document with no words or a null text has
an empty set and matches nothing. Duplicate and null ids are handled as in `deduplicate_documents`.
Hashing the shingles of a very long text takes about 30 times its size in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from flightspark.llm.components import relabel, find_connected_components
from flightspark.llm.corpus import Workspace, materialize_result, deduplicate_documents
from flightspark.llm.shingles import summarize_shingle_sets, find_shared_grams
from flightspark.operators.joins import lookup_join
from flightspark.operators.rows import first_per_key

# A new fragment starts wherever a shingle's document frequency reaches a power of this base.
FRAGMENT_BASE = 4.0
# Salt grams that appear in more document prefixes than this, to spread their candidate generation across tasks.
SALT_DOCUMENTS = 1000
# Number of 64-bit words in a sketch.
SKETCH_WORDS = 8

_HOLDER = ["doc_id", "size", "shared", "rest", "sketch"]


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked if their Jaccard similarity is at least `percent` percent. Each document is first
    compared with the most representative document for each shingle in its prefix, which connects a cluster of near
    duplicates with a few comparisons per member. All candidate pairs still in different components are then compared.
    """
    with Workspace(docs.sparkSession) as workspace:
        groups, _ = _SimilarityIndex.build(docs, words, percent, workspace).connect(
            workspace
        )
        return materialize_result(groups, "near-duplicates")


def near_duplicate_groups_with_partners(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the columns of `near_duplicate_groups`, plus one `partner_id` and its `overlap` per linked document.

    The partner has an identical shingle set if such a document exists. Otherwise it is the most similar of the
    documents that were actually compared.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = _SimilarityIndex.build(docs, words, percent, workspace)
        groups, links = index.connect(workspace)
        duplicate_links = index.members.filter(col("doc_id") != col("leader")).select(
            "doc_id", "leader", "size", lit(1.0)
        )
        links = links.union(duplicate_links)
        symmetric_links = links.union(
            links.select("right", "left", "overlap", "similarity")
        )
        partners = first_per_key(
            symmetric_links, ["left"], [-col("similarity"), "right"]
        ).drop("similarity")
        return materialize_result(
            groups.join(
                partners.toDF("doc_id", "partner_id", "overlap"), "doc_id", "left"
            ),
            "near-duplicates",
        )


def linked_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return the columns of `near_duplicate_groups` plus `n_links`, using all links from `find_similar_pairs`."""
    with Workspace(docs.sparkSession) as workspace:
        with workspace.holding_results():
            links, members = find_similar_pairs(docs, words, percent)
        components = find_connected_components(links, workspace)
        groups = relabel(
            members.withColumnRenamed("leader", "component_id"),
            "component_id",
            components,
        )
        return materialize_result(
            groups.join(count_links(links, members), "doc_id"), "linked-groups"
        )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to those sets.

    The first DataFrame has `left` < `right`, `overlap` and `similarity`. The second has `doc_id`, `n_shingles` and
    `leader`, the smallest id with the same set, which represents the document in the first DataFrame.
    A cluster of n near duplicates has up to n^2 / 2 links; `near_duplicate_groups` avoids enumerating them.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = _SimilarityIndex.build(docs, words, percent, workspace)
        links = index.links_among(
            index.pairs_across(
                index.prefixes().withColumn("group", col("doc_id")), workspace
            )
        )
        ordered_links = links.withColumns(
            {"left": least("left", "right"), "right": greatest("left", "right")}
        )
        return materialize_result(ordered_links, "links"), materialize_result(
            index.members.toDF("doc_id", "n_shingles", "leader"), "copies"
        )


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count the documents linked to each `doc_id` as `n_links`, given the output of `find_similar_pairs`."""
    member_counts = members.groupBy("leader").agg(count("*").alias("copies"))
    symmetric_links = (
        links.select("left", "right")
        .union(links.select("right", "left"))
        .toDF("asking", "leader")
    )
    neighbor_counts = lookup_join(symmetric_links, member_counts, ["leader"]).select(
        "asking", "copies"
    )
    totals = (
        member_counts.union(neighbor_counts)
        .groupBy("leader")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    return lookup_join(members, totals, ["leader"]).select("doc_id", "n_links")


@dataclass(frozen=True)
class _SimilarityIndex:
    """An index of the distinct shingle sets of a corpus, in the global shingle order.

    `members` has each `doc_id` with its `size` and `leader`. `grams` covers the leaders with enough shared shingles
    to reach the threshold. It has one row per leader and shared `gram`, with its `weight`, its `fragment` and `rest`,
    the total weight from that gram onwards. Rows in a document's prefix also carry the document's `sketch`.
    """

    members: DataFrame
    grams: DataFrame
    percent: int

    @classmethod
    def build(
        cls, docs: DataFrame, words: int, percent: int, workspace: Workspace
    ) -> _SimilarityIndex:
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                f"cannot link shingles of {words} words at {percent} percent"
            )
        docs = deduplicate_documents(docs)
        shingle_sets = workspace.stage(summarize_shingle_sets(docs, words))
        min_ids = (
            shingle_sets.filter(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        leader = coalesce("first", "doc_id").alias("leader")
        members = workspace.stage(
            lookup_join(shingle_sets, min_ids, ["digest"]).select(
                "doc_id", "size", leader
            )
        )

        leaders = members.filter(col("doc_id") == col("leader")).drop("leader")
        shared_grams = find_shared_grams(
            docs, words, shingle_sets.agg(F.sum("size")).first()[0] or 0
        ).join(leaders, "doc_id")
        doc_window = Window.partitionBy("doc_id")
        shared_grams = shared_grams.withColumn(
            "shared", F.sum("weight").over(doc_window)
        )
        eligible_grams = workspace.stage(
            shared_grams.filter(100 * col("shared") >= percent * col("size"))
        )

        doc_frequencies = eligible_grams.groupBy("gram").agg(
            count("*").alias("holders")
        )
        suffix_window = doc_window.orderBy(desc("holders"), desc("gram")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        position_columns = {
            "fragment": floor(log(FRAGMENT_BASE, "holders")),
            "rest": F.sum("weight").over(suffix_window),
        }
        grams = (
            lookup_join(eligible_grams, doc_frequencies, ["gram"])
            .filter(col("holders") > 1)
            .withColumns(position_columns)
        )
        word_index = pmod(shiftright("gram", 6), lit(SKETCH_WORDS))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), col("gram").bitwiseAND(63).cast("int")
        )
        sketch = array(
            *(
                bit_xor(when(word_index == i, bit_mask).otherwise(0)).over(doc_window)
                for i in range(SKETCH_WORDS)
            )
        )
        grams = grams.withColumn(
            "sketch", when(100 * col("rest") >= percent * col("size"), sketch)
        )
        return cls(members, workspace.stage(grams.drop("holders")), percent)

    def connect(self, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
        """Compute the rows of `near_duplicate_groups` and return them with the links verified in the process."""
        hub_links = workspace.stage(self.links_among(self.pairs_with_hubs()))
        components = find_connected_components(hub_links, workspace)

        grouped_prefixes = workspace.stage(
            relabel(
                self.prefixes().withColumn("group", col("doc_id")), "group", components
            )
        )
        cross_links = workspace.stage(
            self.links_among(
                workspace.stage(self.pairs_across(grouped_prefixes, workspace))
            )
        )
        merged_components = find_connected_components(
            workspace.stage(
                relabel(relabel(cross_links, "left", components), "right", components)
            ),
            workspace,
        )

        members = self.members.toDF("doc_id", "n_shingles", "component_id")
        return relabel(
            relabel(members, "component_id", components),
            "component_id",
            merged_components,
        ), hub_links.union(cross_links)

    def prefixes(self) -> DataFrame:
        """Return each document's prefix: the grams that could be the first it shares with a linked document."""
        return self.grams.filter(col("sketch").isNotNull()).select("gram", *_HOLDER)

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each document with the hub of each gram in its prefix: the document with the fewest unshared shingles."""
        prefixes = self.prefixes()
        hub_sort_key = struct(col("size") - col("shared"), "doc_id")
        hubs = prefixes.groupBy("gram").agg(
            min_by(struct(*_HOLDER), hub_sort_key).alias("other")
        )
        return self._candidates(
            lookup_join(prefixes, hubs, ["gram"]).filter(
                col("doc_id") != col("other.doc_id")
            )
        )

    def pairs_across(self, prefixes: DataFrame, workspace: Workspace) -> DataFrame:
        """Return all candidate pairs whose `group` differs, pruning on group summaries before joining to members."""
        size = col("size")
        remaining_weight = col("rest")
        index_prefixes = prefixes.filter(
            self._enough(remaining_weight, size, size)
        ).withColumnRenamed("group", "other_group")
        sketch_words = [col("sketch")[i] for i in range(SKETCH_WORDS)]
        summaries = index_prefixes.groupBy("gram", "other_group").agg(
            F.min(size).alias("least"),
            F.max(remaining_weight).alias("most"),
            F.max("shared").alias("most_shared"),
            array(*map(bit_and, sketch_words)).alias("in_all"),
            array(*map(bit_or, sketch_words)).alias("in_any"),
        )
        max_overlap = least(
            remaining_weight,
            "most",
            _overlap_upper_bound(col("most_shared"), col("in_all"), col("in_any")),
        )
        salt_counts = prefixes.groupBy("gram").agg(
            ceil(count("*") / SALT_DOCUMENTS).alias("salts")
        )
        skewed_grams = workspace.stage(salt_counts.filter(col("salts") > 1))
        num_salts = coalesce("salts", lit(1))
        salted_prefixes = lookup_join(prefixes, skewed_grams, ["gram"]).withColumn(
            "salt", pmod(xxhash64("doc_id"), num_salts)
        )
        summaries = lookup_join(summaries, skewed_grams, ["gram"]).withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        candidate_groups = salted_prefixes.join(
            summaries.drop("salts"), ["gram", "salt"]
        ).filter(
            (col("group") != col("other_group"))
            & (col("least") <= size)
            & self._enough(max_overlap, size, col("least"))
        )
        group_members = index_prefixes.select(
            "gram", "other_group", struct(*_HOLDER).alias("other")
        )
        pairs = candidate_groups.join(group_members, ["gram", "other_group"])
        return self._candidates(
            pairs.filter(
                struct("other.size", "other.doc_id") < struct("size", "doc_id")
            )
        )

    def links_among(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs by summing their per-fragment overlaps, and keep those that meet the threshold.

        A hub can be the `right` of a large share of the candidates, so Spark must be able to split that skewed join.
        """
        weights = map_from_entries(collect_list(struct("gram", "weight")))
        segments = self.grams.groupBy("doc_id", "fragment").agg(weights)
        with_left = candidates.join(
            segments.toDF("left", "fragment", "left_segment"), "left"
        )
        segment_pairs = lookup_join(
            with_left,
            segments.toDF("right", "fragment", "right_segment"),
            ["right", "fragment"],
        )
        intersection = map_zip_with(
            "left_segment",
            "right_segment",
            lambda _, left, right: when(left == right, left),
        )
        fragment_overlap = aggregate(
            array_compact(map_values(intersection)),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        pair_overlaps = segment_pairs.groupBy(
            "left", "right", "left_size", "right_size"
        ).agg(F.sum(fragment_overlap).alias("overlap"))
        overlap = col("overlap")
        sizes = (col("left_size"), col("right_size"))
        similarity = (overlap / (sizes[0] + sizes[1] - overlap)).alias("similarity")
        return pair_overlaps.filter(self._enough(overlap, *sizes)).select(
            "left", "right", "overlap", similarity
        )

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        sketch_bound = _overlap_upper_bound(
            col("other.shared"), col("other.sketch"), col("other.sketch")
        )
        max_overlap = least("rest", "other.rest", sketch_bound)
        filtered_pairs = pairs.filter(
            self._enough(max_overlap, col("size"), col("other.size"))
        )
        candidates = filtered_pairs.select(
            "doc_id", "size", "other.doc_id", "other.size"
        )
        return candidates.toDF("left", "left_size", "right", "right_size").distinct()

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def _overlap_upper_bound(
    other_shared: Column, sketch_and: Column, sketch_or: Column
) -> Column:
    """Bound the overlap of a row's document with any member of a group, given the AND and OR of the group's sketches."""
    min_hamming_distance = lit(0)
    for i in range(SKETCH_WORDS):
        constant_bits = bitwise_not(sketch_and[i].bitwiseXOR(sketch_or[i]))
        min_hamming_distance += bit_count(
            col("sketch")[i].bitwiseXOR(sketch_and[i]).bitwiseAND(constant_bits)
        )
    return shiftright(col("shared") + other_shared - min_hamming_distance, 1)
