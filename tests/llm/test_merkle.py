import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from flightspark.llm.merkle import (
    audit,
    build_manifest,
    diff_manifests,
    compute_root_from_proof,
    proof_digest,
    read_manifest,
    write_manifest,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's inclusion proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % fanout
            proof.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + fanout]),
                )
            )
        nodes, leaves_per_node = [
            digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout):
    """Return the expected manifest entries for (id, source, text) rows, keyed by source and leaf index."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves_per_source = [
        sorted(
            (i is not None, i, leaf(i, source, None, 7, text))
            for i, row_source, text in rows
            if row_source == source
        )
        for source in sources
    ]
    trees = [
        reference_merkle_tree([entry[-1] for entry in leaves], fanout)
        for leaves in leaves_per_source
    ]
    root, source_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return {
        (source, leaf_index): (
            *leaves[leaf_index][1:],
            subroot,
            root,
            proof + source_proof,
        )
        for source, leaves, (subroot, proofs), source_proof in zip(
            sources, leaves_per_source, trees, source_proofs
        )
        for leaf_index, proof in enumerate(proofs)
    }


def table(spark, rows):
    docs_df = make_corpus(
        spark, [(i, text) for i, _, text in rows], source=[row[1] for row in rows]
    )
    return docs_df.withColumns(
        {
            "source": col("source").cast("string"),
            "n_chars": lit(7),
            "leaf": lit("taken"),
        }
    )


def collect_manifest_entries(manifest):
    return {
        (row.source, row.place): (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            list(map(tuple, row.proof)),
        )
        for row in manifest.entries.collect()
    }


@pytest.mark.parametrize(
    ("fanout", "local_levels", "sizes"),
    [
        (3, 1, [1, 2, 3, 4, 9, 10, 26, 27, 28, 81, 82, 109, 244]),
        (16, 2, [1, 16, 17, 256, 257, 4097]),
    ],
)
def test_manifest_entries_match_reference(spark, fanout, local_levels, sizes):
    doc_ids = iter(random.Random(1).sample(range(-50, 10_000), sum(sizes)))
    rows = [
        (next(doc_ids), f"s{size}", f"text {n}") for size in sizes for n in range(size)
    ]
    rows += [
        (5, source, text)
        for source in (None, "", "é", "\uffff", "😀")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        *rows[-3:],
        (None, "", "no id"),
        (None, "", None),
        (6, "", generate_text(500_000, 1)),
    ]
    manifest = build_manifest(
        table(spark, rows), fanout=fanout, local_levels=local_levels
    )
    expected = reference_manifest(rows, fanout)
    assert collect_manifest_entries(
        manifest
    ) == expected and manifest.entries.count() == len(rows)
    assert manifest.root == expected[None, 0][3]
    assert dict(manifest.sources.drop("leaves").collect()) == {
        source: entry[2] for (source, _), entry in expected.items()
    }
    assert manifest.entries.select(
        compute_root_from_proof("leaf", "proof")
    ).distinct().collect() == [(manifest.root,)]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    single_row_manifest = build_manifest(table(spark, [(1, "a", "x")]))
    assert single_row_manifest.root == digest("1:1", "1:a", "-", "1:7", "1:x")
    assert single_row_manifest.entries.select(
        "subroot", "proof", proof_digest("proof")
    ).collect() == [(single_row_manifest.root, [], digest())]
    empty_manifest = build_manifest(table(spark, []))
    assert (
        empty_manifest.root,
        empty_manifest.sources.collect(),
        empty_manifest.entries.collect(),
    ) == (None, [], [])


def test_audit_reports_status_of_each_row(spark):
    rows = [(i, f"s{i % 2}", f"text {i}") for i in range(40)]
    manifest = build_manifest(table(spark, rows), fanout=2)
    # Simulate tampering: an edited text, a deleted row, a duplicate, an insert, and a row edited along with its manifest entry.
    tampered_rows = [
        (0, "s0", "Text 0"),
        rows[2],
        rows[2],
        (99, "s1", "new"),
        (3, "s1", "forged"),
        *rows[4:],
    ]
    forged_leaf = when(col("doc_id") == 3, leaf(3, "s1", None, 7, "forged")).otherwise(
        col("leaf")
    )
    actual = dict(
        audit(
            table(spark, tampered_rows),
            manifest.entries.withColumn("leaf", forged_leaf),
            manifest.root,
        ).collect()
    )
    expected_failures = {
        0: "altered",
        1: "missing",
        2: "altered",
        3: "forged",
        99: "unlisted",
    }
    assert actual == {**dict.fromkeys(range(40), "intact"), **expected_failures}


def test_stored_manifest_is_compact_and_round_trips_all_proofs(spark, tmp_path):
    rows = [
        *((i, "big", f"text {i}") for i in range(3000)),
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
    ]
    write_manifest(
        build_manifest(table(spark, rows), fanout=4, local_levels=3), str(tmp_path)
    )
    stored = read_manifest(spark, str(tmp_path))
    expected = reference_manifest(rows, 4)
    assert (
        collect_manifest_entries(stored) == expected
        and stored.root == expected[None, 0][3]
    )
    assert (
        audit(table(spark, rows), stored.entries, stored.root, stored.fields)
        .filter("status <> 'intact'")
        .isEmpty()
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 64 * len(
        rows
    )


def test_write_manifest_is_atomic_and_never_overwrites(spark, tmp_path):
    manifest = build_manifest(table(spark, [(1, "a", "x")]))
    path = str(tmp_path)
    failing_df = manifest.partitions.withColumn(
        "root", raise_error("stopped for the test").cast("string")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        write_manifest(replace(manifest, partitions=failing_df), path)
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, path)

    write_manifest(build_manifest(table(spark, [])), path)
    with pytest.raises(FileExistsError):
        write_manifest(manifest, path)
    empty_manifest = read_manifest(spark, path)
    assert (empty_manifest.root, empty_manifest.entries.collect()) == (None, [])
    assert diff_manifests(empty_manifest, manifest).collect() == [("a", 1, "added")]


def test_diff_manifests_reports_changes_between_versions(spark):
    common_rows = [
        (i, source, f"text {i}")
        for i in range(30)
        for source in ("untouched", "edited", None)
    ]
    old_rows = [
        *common_rows,
        (40, "edited", None),
        (41, "edited", "x"),
        (42, "gone", "moved"),
        (None, None, "a"),
    ]
    new_rows = [
        *common_rows,
        (40, "edited", ""),
        (42, "new", "moved"),
        (None, None, "b"),
        (7, "edited", "text 7"),
    ]
    old, new = (
        build_manifest(table(spark, rows), fanout=4) for rows in (old_rows, new_rows)
    )
    assert {
        (row.source, row.doc_id): row.change
        for row in diff_manifests(old, new).collect()
    } == {
        ("edited", 7): "altered",
        ("edited", 40): "altered",
        ("edited", 41): "removed",
        ("gone", 42): "removed",
        ("new", 42): "added",
        (None, None): "altered",
    }
    assert diff_manifests(old, old).isEmpty()
    with pytest.raises(ValueError, match="cannot be compared"):
        diff_manifests(old, replace(new, fields=["doc_id"]))
