"""Tests for the store: atomic commits, daily partition overwrites and initialization."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from flightspark.jobs.setup import initialize_store
from flightspark.sources.files import read_table
from flightspark.sources.folders import StagingArea, shared_folder
from flightspark.sources.store import Store
from flightspark.tables import LEGS, ROUTES, SchemaMismatch
from tests.support import index_by_key, make_df, write_landing_file, leg, make_route

MONDAY = date(2026, 3, 9)
TUESDAY = date(2026, 3, 10)
TWO_DAY_LEGS = [leg("monday", flight_date=MONDAY), leg("tuesday", flight_date=TUESDAY)]


def keys(legs_df) -> set[str]:
    return set(index_by_key(legs_df, "unique_key"))


def test_failed_transaction_leaves_store_unchanged(spark, store):
    with store.transaction() as txn:
        txn.replace(LEGS, make_df(spark, LEGS, TWO_DAY_LEGS))
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace(ROUTES, make_df(spark, ROUTES, [make_route("AFR1")]))
        txn.clear(LEGS)
        assert txn.read(LEGS).isEmpty() and keys(store.read(LEGS)) == {
            "monday",
            "tuesday",
        }
        raise KeyboardInterrupt

    assert keys(store.read(LEGS)) == {"monday", "tuesday"}
    assert store.read(ROUTES).isEmpty() and store.read(ROUTES).schema == ROUTES.schema


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.marks["by"] = "slow"
        with store.transaction() as fast_txn:
            fast_txn.marks["by"] = "fast"
    with store.transaction() as txn:
        assert txn.marks == {"by": "fast"}


@pytest.mark.parametrize("copy", [True, False])
def test_replace_days_does_not_rewrite_other_partitions(spark, store, tmp_path, copy):
    write_landing_file(tmp_path, LEGS, TWO_DAY_LEGS)
    initialize_store(store, str(tmp_path), [LEGS], copy=copy)
    monday_files = store.read(LEGS, {"flight_date": MONDAY}).inputFiles()

    with store.transaction() as txn:
        txn.replace_days(
            LEGS, [TUESDAY], make_df(spark, LEGS, [leg("new", flight_date=TUESDAY)])
        )
        assert keys(txn.read(LEGS, since=TUESDAY)) == {"new"}
    initialize_store(store, str(tmp_path), [LEGS], copy=copy)

    assert keys(store.read(LEGS)) == {"monday", "new"}
    assert store.read(LEGS, {"flight_date": MONDAY}).inputFiles() == monday_files
    assert keys(read_table(spark, str(tmp_path), LEGS)) == {"monday", "tuesday"}


def test_superseded_files_are_listed_as_unused_and_remain_readable(spark, store):
    with store.transaction() as txn:
        txn.replace(LEGS, make_df(spark, LEGS, TWO_DAY_LEGS))
    previous_df = store.read(LEGS)
    with store.transaction() as txn:
        txn.replace(LEGS, previous_df.limit(1))
        assert store.unused_folders() == []

    (unused_dir,) = store.unused_folders()
    assert all(
        urlparse(file).path.startswith(urlparse(unused_dir).path)
        for file in previous_df.inputFiles()
    )
    assert keys(previous_df) == {"monday", "tuesday"}


def test_store_root_can_be_read_as_data_directory(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.replace(LEGS, make_df(spark, LEGS, TWO_DAY_LEGS))
    branch = Store(spark, str(tmp_path / "branch"))
    initialize_store(branch, store.root, [LEGS], copy=False)
    with branch.transaction() as txn:
        txn.replace_days(LEGS, [MONDAY], LEGS.rows(spark))

    assert keys(read_table(spark, branch.root, LEGS)) == {"tuesday"}
    assert keys(read_table(spark, store.root, LEGS)) == {"monday", "tuesday"}


def test_initialize_store_rejects_schema_mismatch(spark, store, tmp_path):
    make_df(spark, LEGS, TWO_DAY_LEGS).withColumn(
        "flight_date", lit("monday")
    ).write.parquet(str(tmp_path / "flight_dynamic.parquet"))
    with pytest.raises(SchemaMismatch, match="flight_date:string"):
        initialize_store(store, str(tmp_path), [LEGS])
    assert not store.has(LEGS)


def test_read_prevents_sql_injection_and_path_traversal(spark, store):
    with store.transaction() as txn:
        txn.replace(
            ROUTES,
            make_df(spark, ROUTES, [make_route("AFR1"), make_route("' OR ''='")]),
        )
    assert list(
        index_by_key(store.read("flight_static", {"callsign": "' OR ''='"}), "callsign")
    ) == ["' OR ''='"]
    with pytest.raises(ValueError):
        store.read("../elsewhere")


def test_staging_area_uses_shared_directory_and_cleans_up_on_exit(spark):
    with StagingArea(spark) as staging:
        file = Path(urlparse(staging.stage(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert not file.parent.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
