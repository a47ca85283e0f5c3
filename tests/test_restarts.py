"""Tests for restarting from state left by a previous process."""

import subprocess
import sys
from pathlib import Path

import pytest

import loadbay
from loadbay.operators.load import publish_deliveries
from loadbay.sources.exports import Export
from tests.helpers import assert_rows_equal

# Exports a DataFrame, publishes one delivery, then exits without cleanup while a second is still staged.
PREVIOUS_RUN_SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
import loadbay
from loadbay.operators.load import publish_deliveries
from loadbay.sources.exports import Export

home = sys.argv[1]
settings = {"spark.ui.enabled": False, "spark.checkpoint.dir": home, "spark.sql.warehouse.dir": home}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
Export(spark, f"{home}/export").replace(spark.range(100), "parquet")
table = loadbay.connect(spark, f"{home}/depot").create_table("numbers", "id bigint not null")
publish_deliveries({"first": spark.range(5)}, table)
loadbay.StagedLoad(spark.range(1), table, "append", loadId="second").add("all", spark.range(5, 9))
os._exit(0)
"""


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    folder = tmp_path_factory.mktemp("earlier")
    root = Path(loadbay.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", PREVIOUS_RUN_SCRIPT, folder],
        cwd=root,
        check=True,
        capture_output=True,
        timeout=600,
    )
    return folder


def test_restart_discards_orphaned_staging(spark, home):
    table = loadbay.connect(spark, f"{home}/depot").table("numbers")
    (orphaned_staging,) = table.staging()
    results = publish_deliveries(
        {"first": spark.range(5), "second": spark.range(5, 9)}, table
    )
    assert [result.rows_written for result in results.values()] == [0, 4]
    assert_rows_equal(table.read(), spark.range(9))
    assert table.staging() == [] and table.unused_folders() == [
        (table.folder / orphaned_staging).path
    ]


def test_export_replaces_previous_run_output_at_same_path(spark, home):
    export = Export(spark, f"{home}/export")
    assert export.replace(spark.range(3), "parquet") == f"{home}/export/current"
    assert_rows_equal(
        spark.read.parquet(f"{home}/export", recursiveFileLookup=True), spark.range(3)
    )
    assert len(export.unused_folders()) == 1
