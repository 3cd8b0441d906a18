"""Merkle manifests for datasets: one root hash over all rows, and an inclusion proof for each row.

Digests are lowercase hex SHA-256 and are hashed in that text form. While a level has more than one node, each *run*
of `fanout` consecutive nodes (the last may be shorter) is hashed into a parent node. Each source has its own tree,
whose root is its *subroot*. The subroots, ordered by source, are the leaves of a top-level tree.

Proofs are built with a butterfly exchange. A *partition* is an aligned range of leaves that hashes its own subtree.
In round r, partitions whose indices differ only in digit r exchange their current roots. Each then has a full run:
it records the other nodes as siblings and hashes the parent, as do all groups under that parent in parallel.
After the last round every partition has the root and its own upper proof, so no top-down pass is needed.
No group has more than `fanout` members, so a source of any size is distributed without skew.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from flightspark.llm.corpus import Workspace, materialize_result
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import number_rows
from flightspark.operators.rows import alias_columns, union_by_name
from flightspark.sources.folders import HadoopFolder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_CHARS = 64
# One step per level, from the leaf upwards: the node's left and right siblings within its run.
PROOF_TYPE = "array<struct<left: string, right: string>>"
HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The Merkle `root` over a dataset's `fields` (None for an empty dataset) and the trees below it.

    Proofs take kilobytes each, so they are only expanded on read. The manifest stores `partitions`, each with its
    leaves and the single upper proof they share.
    """

    root: str | None
    fields: list[str]
    fanout: int
    local_levels: int
    partitions: DataFrame

    @property
    def sources(self) -> DataFrame:
        """One row per `source`, with its number of `leaves` and its `subroot`."""
        first_partitions = self.partitions.filter(col("partition") == 0)
        return first_partitions.select(
            "tree.source", "leaves", col("node").alias("subroot")
        )

    @property
    def entries(self) -> DataFrame:
        """Each row's `doc_id`, `leaf`, `source`, 0-based index in that source (`place`), `subroot`, `root` and `proof`."""
        with_proofs = _MerkleForestBuilder(self.fanout, self.local_levels).prove(
            self.partitions
        )
        return with_proofs.select(
            "row.*",
            "tree.source",
            "place",
            col("node").alias("subroot"),
            "root",
            "proof",
        )


def leaf_digest(*fields: Column | str) -> Column:
    """Hash `fields` as strings. Each is encoded as `-` if null, otherwise as its UTF-8 length, `:` and its value."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _digest(*(coalesce(field, lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a `leaf` and its inclusion `proof`."""
    return aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a `proof`, level by level and from left to right."""
    return _digest(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    fanout: int = 16,
    local_levels: int = 2,
    extra_columns: Mapping[str, Column] | None = None,
) -> Manifest:
    """Build a manifest over the `fields` of `docs`, which must have `doc_id` and `source` columns.

    A partition has `fanout ** local_levels` leaves; digests do not depend on the partition size. `extra_columns` are
    expressions over `docs` to include in the entries. Texts of any length are hashed map-side and never shuffled.

    Every row becomes a leaf, including duplicates. Leaves are sorted by id (nulls first), then by digest. Sources are
    sorted by their UTF-8 bytes (nulls first). Null and empty texts have different digests.
    """
    if fanout < 2 or local_levels < 1:
        raise ValueError(
            f"cannot build trees of fanout {fanout} with {local_levels} local levels"
        )
    builder = _MerkleForestBuilder(fanout, local_levels)
    row = struct(
        "doc_id",
        leaf_digest(*fields).alias("leaf"),
        *alias_columns(extra_columns or {}),
    )
    with Workspace(docs.sparkSession) as workspace:
        source_partitions, source_proofs = builder.grow(
            workspace.stage(
                docs.select(struct("source").alias("tree"), row.alias("row"))
            )
        )
    subroots = source_proofs.filter(col("partition") == 0)
    subroot_leaf = struct("tree", col("node").alias("leaf"))
    top_partitions, top_proofs = builder.grow(
        subroots.select(lit(0).alias("tree"), subroot_leaf.alias("row"))
    )

    top_entries = builder.prove(top_partitions.join(top_proofs, _PARTITION_KEYS))
    subroot_proofs = top_entries.select(
        "row.tree", col("node").alias("root"), col("proof").alias("above")
    )
    upper_proofs = (
        lookup_join(source_proofs, subroot_proofs, ["tree"])
        .withColumn("proof", concat("proof", "above"))
        .drop("above")
    )
    root = top_proofs.agg(F.max("node")).first()[0]
    return Manifest(
        root,
        list(fields),
        fanout,
        local_levels,
        source_partitions.join(upper_proofs, _PARTITION_KEYS),
    )


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a folder that does not already contain one.

    `HEADER_FILE`, which holds the root and the name of the partitions table, is published last. A failed write
    therefore leaves no manifest and is safe to retry.
    """
    folder = HadoopFolder(manifest.partitions.sparkSession, path)
    table_name = f"partitions-{uuid4().hex}"
    if folder.names(HEADER_FILE):
        raise FileExistsError(f"{path} already holds a manifest")
    manifest.partitions.write.parquet(f"{path}/{table_name}", compression="zstd")
    folder.publish_text(
        HEADER_FILE, json.dumps({**vars(manifest), "partitions": table_name}, indent=2)
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest from a folder without verifying it. Use `audit` with a trusted root for verification."""
    folder = HadoopFolder(spark, path)
    if not folder.names(HEADER_FILE):
        raise FileNotFoundError(f"{path} holds no manifest")
    header = json.loads(folder.read_text(HEADER_FILE))
    return Manifest(
        **{**header, "partitions": spark.read.parquet(f"{path}/{header['partitions']}")}
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Compare two versions of a dataset using only their manifests.

    Each `source` and `doc_id` pair (including nulls) whose rows differ gets a `change` of `added`, `removed` or
    `altered`. A different number of duplicates counts as `altered`. Sources with matching subroots are skipped.
    """
    if old.fields != new.fields:
        raise ValueError(
            f"leaves of {old.fields} cannot be compared with leaves of {new.fields}"
        )

    def get_changed_source_leaves(
        manifest: Manifest, other: Manifest, side: str
    ) -> DataFrame:
        other_subroots = other.partitions.filter(col("partition") == 0).select(
            "tree", "node", lit(True).alias("same")
        )
        changed = lookup_join(
            manifest.partitions, other_subroots, ["tree", "node"]
        ).filter(col("same").isNull())
        rows = changed.select("tree.source", explode("rows").alias("row"))
        return rows.select("source", "row.doc_id", "row.leaf", lit(True).alias(side))

    combined = union_by_name(
        get_changed_source_leaves(old, new, "old"),
        get_changed_source_leaves(new, old, "new"),
    )
    leaf_counts = combined.groupBy("source", "doc_id", "leaf").agg(
        count("old").alias("old"), count("new").alias("new")
    )
    change = (
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(bool_or(col("old") != col("new")), "altered")
    )
    return (
        leaf_counts.groupBy("source", "doc_id")
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def audit(
    docs: DataFrame,
    entries: DataFrame,
    root: str | None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Verify `docs` against a manifest's `entries`, trusting only `root`.

    Each `doc_id` in either input gets a `status`: `forged` if any of its proofs fails to verify, `unlisted` if it has
    no entry, `missing` if it has no row, `altered` if its rows and entries differ, and `intact` otherwise.
    """
    is_verified = (
        compute_root_from_proof("leaf", "proof").eqNullSafe(lit(root)).alias("proven")
    )
    combined = union_by_name(
        docs.select("doc_id", leaf_digest(*fields).alias("leaf")),
        entries.select("doc_id", "leaf", is_verified),
    )
    leaf_counts = combined.groupBy("doc_id", "leaf").agg(
        count_if(col("proven").isNull()).alias("rows"),
        count("proven").alias("listed"),
        bool_and("proven").alias("proven"),
    )
    status = (
        when(~bool_and("proven"), "forged")
        .when(F.sum("listed") == 0, "unlisted")
        .when(F.sum("rows") == 0, "missing")
        .when(bool_or(col("rows") != col("listed")), "altered")
        .otherwise("intact")
    )
    return leaf_counts.groupBy("doc_id").agg(status.alias("status"))


_PARTITION_KEYS = ["tree", "leaves", "partition"]


@dataclass(frozen=True)
class _MerkleForestBuilder:
    """Builds many Merkle trees at once. Level n of a tree is hashed only if it has more than fanout ** n `leaves`."""

    fanout: int
    local_levels: int

    @property
    def partition_leaves(self) -> int:
        return self.fanout**self.local_levels

    def grow(self, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the trees from each leaf's `tree` and `row`, a struct that is its sort key and holds its `leaf` digest.

        Return two DataFrames keyed by partition: one with its `rows`, and one with its upper `proof` and its tree's
        root as `node`.
        """
        numbered = number_rows(leaves, ["tree", "row"], "number")
        tree_ranges = numbered.groupBy("tree").agg(
            F.min("number").alias("first"), count("*").alias("leaves")
        )
        partition = _int_div(col("number") - col("first"), self.partition_leaves)
        assigned = lookup_join(numbered, tree_ranges, ["tree"]).withColumn(
            "partition", partition
        )
        grouped = assigned.groupBy(*_PARTITION_KEYS).agg(
            sort_array(collect_list("row")).alias("rows")
        )
        partitions = materialize_result(grouped, "manifest-leaves")

        local_root = col("nodes")[0].alias("node")
        empty_proof = array().cast(PROOF_TYPE).alias("proof")
        proofs = self._hash_locally(partitions).select(
            *_PARTITION_KEYS, local_root, empty_proof
        )
        stride = 1
        max_partition = partitions.agg(F.max("partition")).first()[0] or 0
        while stride <= max_partition:
            proofs = self._swap(proofs, stride)
            stride = stride * self.fanout
        return partitions, materialize_result(proofs, "manifest-proofs")

    def prove(self, partitions: DataFrame) -> DataFrame:
        """Explode `partitions` into each `row` with its leaf index (`place`), prepending the local steps to `proof`."""
        rows = self._hash_locally(partitions).select(
            "*", posexplode("rows").alias("at", "row")
        )
        steps = []
        for level in range(self.local_levels):
            node_index = _int_div(col("at"), self.fanout**level).cast("int")
            step = _siblings(
                col(f"runs_{level}")[_int_div(node_index, self.fanout)],
                node_index % self.fanout,
            )
            steps.append(
                when(col("leaves") > self.fanout**level, array(step)).otherwise(array())
            )
        leaf_index = col("partition") * self.partition_leaves + col("at")
        return rows.withColumns({"place": leaf_index, "proof": concat(*steps, "proof")})

    def _hash_locally(self, partitions: DataFrame) -> DataFrame:
        """Add the concatenated runs of each local level n as `runs_n`, and `nodes` holding just the subtree's root."""
        hashed = partitions.withColumn("nodes", col("rows.leaf"))
        for level in range(self.local_levels):
            starts = sequence(lit(1), size("nodes"), lit(self.fanout))
            runs = transform(
                starts,
                lambda start: array_join(F.slice("nodes", start, self.fanout), ""),
            )
            parents = transform(f"runs_{level}", lambda run: _digest(run))
            nodes = when(col("leaves") > self.fanout**level, parents).otherwise(
                col("nodes")
            )
            hashed = hashed.withColumn(f"runs_{level}", runs).withColumn("nodes", nodes)
        return hashed

    def _swap(self, proofs: DataFrame, stride: int) -> DataFrame:
        """Run one butterfly exchange round among partitions `stride` apart. Finished trees pass through unchanged.

        A tree's last subtree may lack partitions that others need as partners in the next round. Each group therefore
        also emits its parent in placeholder rows for its missing members, which have no proof and are dropped at the end.
        """
        subtree_leaves = stride * self.partition_leaves
        slot = (_int_div(col("partition"), stride) % self.fanout).cast("int")
        members = sort_array(collect_list(struct("partition", "node", "proof")))
        groups = proofs.groupBy(
            "tree",
            "leaves",
            (col("partition") - slot * lit(stride).cast("long")).alias("first"),
        )
        run = array_join("members.node", "")
        member = get("members", col("slot"))
        exchanged = groups.agg(members.alias("members")).withColumns(
            {"run": run, "parent": _digest(run)}
        )
        has_parent = col("leaves") > subtree_leaves
        has_next_round = col("leaves") > subtree_leaves * self.fanout
        extended_proof = concat(
            member["proof"], array(_siblings(col("run"), col("slot")))
        )
        return (
            exchanged.withColumn("slot", explode(lit(list(range(self.fanout)))))
            .filter(member["proof"].isNotNull() | has_next_round)
            .select(
                "tree",
                "leaves",
                (col("first") + col("slot").cast("long") * stride).alias("partition"),
                when(has_parent, col("parent")).otherwise(member["node"]).alias("node"),
                when(has_parent, extended_proof)
                .otherwise(member["proof"])
                .alias("proof"),
            )
        )


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _siblings(run: Column, slot: Column) -> Column:
    left = F.left(run, slot * DIGEST_CHARS)
    right = substr(run, (slot + 1) * DIGEST_CHARS + 1)
    return struct(left.alias("left"), right.alias("right"))


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
