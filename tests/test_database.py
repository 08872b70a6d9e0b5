"""Test that commits are atomic across tables and that writes touch only the necessary files."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, lit, raise_error

from rentframe import Database
from rentframe.sources import database
from rentframe.sources.files import Location
from rentframe.sources.manifest import CommitConflictError
from rentframe.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    pin,
    pin_counted,
    materialize_with_cleanup,
    drop_scratch_table,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def db(spark, export, target):
    return Database(spark, export(actor=[{"actor_id": 1}]), target)


def test_commit_is_visible_to_new_reader(spark, db, target):
    db.commit(
        db.replace("a", spark.range(2)),
        db.replace("b", spark.range(1)),
        marks={"reached": 5},
    )
    reader = Database(spark, target)
    assert (
        collect_sorted_rows(reader["a"]),
        collect_sorted_rows(reader["b"]),
        reader.marks,
    ) == ([(0,), (1,)], [(0,)], {"reached": 5})
    assert collect_sorted_rows(reader["actor"], "actor_id") == [(1,)]


def test_failed_write_leaves_all_tables_unchanged(spark, db, target):
    db.store("a", spark.range(2))
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        db.commit(db.replace("a", spark.range(9)), db.replace("b", failing_df))

    reader = Database(spark, target, target)
    assert reader["a"].count() == 2
    assert "b" not in reader
    assert reader.unused_folders()
    assert not set(reader.unused_folders()) & set(reader.folders("a"))


def test_concurrent_writer_conflicts_until_refreshed(spark, db, target):
    concurrent_db = Database(spark, db.export_dir, target)
    db.store("a", spark.range(1))
    with pytest.raises(CommitConflictError):
        concurrent_db.store("b", spark.range(1))
    concurrent_db.refresh()
    concurrent_db.store("b", spark.range(1))
    assert {"a", "b"} <= set(Database(spark, target).table_names())


def test_write_without_target_leaves_source_unchanged(spark, db, target):
    db.store("a", spark.range(1))
    assert Database(spark, target).store("a", spark.range(5)).count() == 5
    assert Database(spark, target)["a"].count() == 1


def test_unknown_table_error_includes_table_name(db):
    with pytest.raises(KeyError, match="nowhere"):
        db["nowhere"]


def test_append_reuses_existing_files_and_compacts_small_files(spark, db, monkeypatch):
    monkeypatch.setattr(database, "MAX_APPENDED_FOLDERS", 4)
    db.store("log", spark.range(10, 5000))
    (base_folder,) = db.folders("log")
    for row_id in range(10):
        db.commit(db.append("log", spark.range(row_id, row_id + 1)))
    assert base_folder in db.folders("log")
    assert len(db.folders("log")) <= 4
    assert collect_sorted_rows(db["log"]) == [(row_id,) for row_id in range(5000)]
    unmerged_folders = db.unmerged_folders("log")
    assert len(unmerged_folders) == 5 and collect_sorted_rows(
        db.read("log", unmerged_folders)
    ) == collect_sorted_rows(db["log"])
    assert not set(unmerged_folders) & set(db.unused_folders())


def test_partition_overwrite_and_append(spark, db):
    db.commit(
        db.replace("t", spark.range(6).selectExpr("id % 3 AS part", "id"), "part")
    )
    db.commit(
        db.replace_partitions(
            "t", spark.range(9, 10).selectExpr("0L AS part", "id"), "part", [0, 1]
        )
    )
    db.commit(db.append("t", spark.range(7, 8).selectExpr("id", "2L AS part")))
    assert collect_sorted_rows(db["t"]) == [(0, 9), (2, 2), (2, 5), (2, 7)]


def test_additive_deltas_are_compacted_once_larger_than_base_table(spark, db, target):
    def make_totals(*range_args):
        return spark.range(*range_args).selectExpr("xxhash64(id) AS key", "1L AS total")

    db.store("totals", make_totals(20_000))
    base_folders = db.folders("totals")
    for _ in range(3):
        db.commit(db.add_to("totals", ["key"], make_totals(19_999, 20_001)))
    assert db.folders("totals") == base_folders
    assert collect_sorted_rows(
        Database(spark, target)["totals"].groupBy("total").count()
    ) == [(1, 19_999), (3, 1), (4, 1)]

    for _ in range(2):
        db.commit(db.add_to("totals", ["key"], make_totals(19_999)))
    assert db.folders("totals") != base_folders
    assert collect_sorted_rows(db["totals"].groupBy("total").count()) == [
        (3, 20_000),
        (4, 1),
    ]


def test_latest_patch_per_key_takes_precedence_after_compaction(
    spark, db, monkeypatch, tmp_path
):
    def commit_patch(target_db, key, *values):
        patch_df = spark.range(key, key + 1).select(
            "id", explode(lit(list(values)).cast("array<long>")).alias("value")
        )
        target_db.commit(target_db.patch("t", spark.range(key, key + 1), patch_df))

    monkeypatch.setattr(database, "MAX_APPENDED_FOLDERS", 3)
    db.store(
        "t",
        spark.range(20_000).selectExpr("id", "if(id < 4, 0, xxhash64(id)) AS value"),
    )
    base_folders = db.folders("t")
    for change in [(0, 1), (1,), (0, 2, 3), (2,), (1, 4)]:
        commit_patch(db, *change)
    assert db.folders("t") == base_folders
    unused_folder_names = {folder.split("/")[-1] for folder in db.unused_folders()}
    assert unused_folder_names and unused_folder_names.isdisjoint(
        file.split("/")[-2] for file in db["t"].inputFiles()
    )
    assert collect_sorted_rows(db["t"].where("id < 4")) == [
        (0, 2),
        (0, 3),
        (1, 4),
        (3, 0),
    ]

    cloned_db = Database(spark, db.target, str(tmp_path / "copy"))
    commit_patch(cloned_db, 1, 5)
    cloned_db.commit(
        cloned_db.append("t", spark.range(2, 3).selectExpr("id", "6L AS value"))
    )
    assert collect_sorted_rows(cloned_db["t"].where("id < 4")) == [
        (0, 2),
        (0, 3),
        (1, 5),
        (2, 6),
        (3, 0),
    ]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    pinned_df, count = pin_counted(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in pinned_df.inputFiles()
    )


def test_scratch_scope_drops_only_tables_pinned_in_scope(spark):
    before_df = pin(spark.range(1))
    with scratch_scope():
        scoped_df = pin(spark.range(1))
    after_df = pin(spark.range(1))
    assert [
        Location(spark, df.inputFiles()[0]).is_file()
        for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]


def test_drop_scratch_table_deletes_files_immediately(spark):
    pinned_df = pin(spark.range(1))
    drop_scratch_table(pinned_df)
    assert not Location(spark, pinned_df.inputFiles()[0]).is_file()


def test_materialize_with_cleanup_drops_intermediate_tables(spark):
    def build_result():
        intermediate_dfs.append(pin(spark.range(3)))
        return intermediate_dfs[0].where("id > 1")

    intermediate_dfs = []
    assert collect_sorted_rows(materialize_with_cleanup(build_result)) == [(2,)]
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).is_file()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
