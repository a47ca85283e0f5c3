"""Tests for shared storage: the journal, file cleanup, and read isolation of folder tables."""

import json
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadbay import NO_DUPLICATES, RowsWhere, StagedLoad, load, shared
from loadbay.errors import (
    ConcurrentModification,
    InvalidOption,
    LoadbayError,
    LoadFailed,
)
from loadbay.journal import Journal
from loadbay.operators.copying import compact_table
from loadbay.operators.load import publish_deliveries
from loadbay.parallel import parallel_map
from loadbay.shared import Folder, pinned
from tests.helpers import assert_rows_equal, inject_task_failure, make_df


def test_concurrent_journal_updates_are_not_lost(spark, tmp_path):
    def increment_count(_):
        Journal(Folder(spark, str(tmp_path))).update(
            lambda state: {"count": state.get("count", 0) + 1}
        )

    parallel_map(spark, increment_count, range(12))
    entries = sorted(tmp_path.glob("_journal/*.json"))
    assert [json.loads(entry.read_text())["count"] for entry in entries] == list(
        range(1, 13)
    )


def test_staging_lookup_reads_only_latest_journal_entry(spark, folders, monkeypatch):
    table = folders.create_table("numbers", "id bigint not null")
    read_text = Folder.read_text
    files_read = []
    publish_deliveries({name: spark.range(2) for name in "ab"}, table)
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name) or read_text(folder, name),
    )
    assert table.staging() == [] and len(files_read) == 1


def test_user_provided_folder_is_never_removed(spark, tmp_path):
    user_folder = Folder(spark, str(tmp_path))
    owned_folder = user_folder.new_child("own").make()
    assert not user_folder.remove_if_own() and owned_folder.remove_if_own()
    assert user_folder.exists() and not owned_folder.exists()


def test_pinned_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with pinned(spark.range(3)) as df:
        files = [Path(file.removeprefix("file://")) for file in df.inputFiles()]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_pins_released_deletes_files_pinned_in_its_scope(spark):
    with shared.pins_released():
        files = [
            Path(file.removeprefix("file://"))
            for file in shared.pin(spark.range(3)).inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert shared.pin(spark.range(3)).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        applicationId="on a cluster", master=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(LoadbayError, match="spark.checkpoint.dir"):
        shared.get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_reader_snapshot_survives_overwrite(spark, folders):
    table = folders.table("numbers")
    load(spark.range(3), table)
    snapshot_df = table.read()
    load(spark.range(5, 6), table, "overwrite")
    assert_rows_equal(snapshot_df, spark.range(3))
    assert_rows_equal(table.read(), [(5,)])


def test_vacuum_removes_only_replaced_data_from_current_run(spark, folders):
    table = folders.table("numbers")
    load(spark.range(3), table)
    load(spark.range(4), table, "overwrite")
    earlier_run_folder = (table.folder / "rows-of_an_earlier_run").make()
    with StagedLoad(spark.range(1), table, "append") as staged:
        staged.add("all", spark.range(4, 6))
        table.vacuum(grace_seconds=600)
        assert len(table.unused_folders()) == 3
        table.vacuum()
        staged.publish()
    assert table.unused_folders() == [earlier_run_folder.path]
    assert_rows_equal(table.read(), spark.range(6))


def test_replacing_range_does_not_rewrite_other_partitions(spark, folders):
    table = folders.create_table(
        "numbers", "id bigint not null", slice_by='FLOOR("id" / 10)'
    )
    load(spark.range(30), table, "append")
    untouched_files = {
        file for file in table.read().inputFiles() if "slice=1" not in file
    }
    for _ in range(2):
        predicate = RowsWhere('"id" BETWEEN 13 AND 19')
        load(
            spark.range(15, 16),
            table,
            "append",
            replacing=predicate,
            reliabilityLevel=NO_DUPLICATES,
        )
    assert untouched_files < set(table.read().inputFiles())
    assert_rows_equal(
        table.read(), [(row_id,) for row_id in (*range(13), 15, *range(20, 30))]
    )


def test_load_with_table_lock_is_atomic(spark, folders):
    table = folders.create_table("numbers", "id bigint")
    with pytest.raises(LoadFailed):
        load(
            inject_task_failure(spark.range(0, 400, 1, 4), "id", 399, attempts=9),
            table,
            "append",
            tableLock=True,
        )
    assert table.count() == 0 and table.folder.names() == ["_journal"]
    load(
        inject_task_failure(spark.range(0, 400, 1, 4), "id", 399, attempts=1),
        table,
        "append",
        tableLock=True,
    )
    assert_rows_equal(table.read(), spark.range(400))


def test_misspelled_option_is_logged(spark, folders, caplog):
    load(spark.range(1), folders.table("numbers"), reliability=NO_DUPLICATES)
    assert "no use for the options reliability" in caplog.text


def test_folder_backend_rejects_credentials_and_logs_database_only_options(
    spark, folders, caplog
):
    with pytest.raises(InvalidOption, match="accessToken"):
        # Dummy token, not a real credential.
        folders.replica(accessToken="made-up")
    load(
        spark.range(1),
        folders.table("numbers"),
        isolationLevel="SERIALIZABLE",
        fireTriggers=True,
    )
    assert "no use for the options fireTriggers, isolationLevel" in caplog.text


def test_publish_fails_after_concurrent_schema_change(spark, folders):
    table = folders.create_table("numbers", "id bigint not null")
    with StagedLoad(spark.range(1), table, "append") as staged, pytest.raises(
        ConcurrentModification
    ):
        staged.add("all", spark.range(3))
        load(spark.range(1).toDF("other"), table, "overwrite")
        staged.publish()
    assert table.count() == 1 and table.staging() == []


def test_replace_fails_after_concurrent_append_without_losing_rows(spark, folders):
    table = folders.table("numbers")
    load(spark.range(3), table)
    with StagedLoad(spark.range(1), table, "append") as staged, pytest.raises(
        ConcurrentModification
    ):
        staged.add("all", spark.range(3))
        load(spark.range(3, 5), table, "append")
        staged.publish(RowsWhere('"id" < 10'))
    assert_rows_equal(table.read(), spark.range(5))
    assert table.staging() == []


@pytest.mark.parametrize("slice_by", [None, '"id" % 2'])
def test_best_effort_load_fails_if_table_is_compacted_mid_write(
    spark, folders, monkeypatch, slice_by
):
    table = folders.create_table("numbers", "id bigint not null", slice_by=slice_by)
    write_files = table.write_files

    def compact_mid_write(df, plan, folder):
        first_result = write_files(df.filter("id < 3"), plan, folder)
        compact_table(folders.table("numbers"))
        return first_result + write_files(df.filter("id >= 3"), plan, folder)

    monkeypatch.setattr(table, "write_files", compact_mid_write)
    with pytest.raises(ConcurrentModification):
        load(spark.range(5), table, "append")
    assert_rows_equal(table.read(), spark.range(3))


def test_rewrite_fails_if_concurrent_best_effort_load_finishes_first(
    spark, folders, monkeypatch
):
    table = folders.create_table("numbers", "id bigint not null")
    write_files, rewrites = table.write_files, []

    def start_rewrite_mid_write(df, plan, folder):
        first_result = write_files(df.filter("id < 3"), plan, folder)
        rewrites.append(
            open_loads.enter_context(StagedLoad(df, folders.table("numbers"), "append"))
        )
        rewrites[0].add("all", spark.range(3))
        return first_result + write_files(df.filter("id >= 3"), plan, folder)

    monkeypatch.setattr(table, "write_files", start_rewrite_mid_write)
    with ExitStack() as open_loads:
        load(spark.range(5), table, "append")
        with pytest.raises(ConcurrentModification):
            rewrites[0].publish(RowsWhere("1 = 1"))
    assert_rows_equal(table.read(), spark.range(5))


def test_small_load_compaction_preserves_partitions_and_skips_large_loads(
    spark, folders
):
    table = folders.create_table("numbers", "id bigint not null", slice_by='"id" % 2')
    load(spark.range(6, 50_000, 1, 1), table, "append")
    large_load_files = set(table.read().inputFiles())
    for start in (0, 2, 4):
        load(spark.range(start, start + 2, 1, 1), table, "append")
    table.gather_small_loads(at_once=3)
    assert (
        large_load_files < set(table.read().inputFiles())
        and len(table.manifest().folders) == 4
    )
    assert_rows_equal(
        table.read_around(make_df(spark, "id bigint", (1,))), spark.range(1, 50_000, 2)
    )


def test_compaction_merges_folders_and_preserves_identities_nulls_and_load_names(
    spark, folders
):
    table = folders.create_table(
        "amounts", "key bigint, amount int", identity="key", defaults={"amount": "7"}
    )
    for name, amount in (("first", None), ("second", 4)):
        publish_deliveries(
            {name: make_df(spark, "amount int", (amount,))}, table, keepNulls=True
        )
    compact_table(table)
    assert len(table.manifest().folders) == 1 and table.has_published("first")
    assert_rows_equal(table.read(), [(1, None), (2, 4)])


def test_load_is_cancelled_after_query_timeout(spark, folders):
    slow_df = spark.range(0, 10**15, 1, 1).filter(F.xxhash64("id") == 0)
    with pytest.raises(LoadFailed, match="cancelled"):
        load(
            slow_df,
            folders.table("numbers"),
            queryTimeout=1,
            reliabilityLevel=NO_DUPLICATES,
        )
    assert not folders.table("numbers").exists()
