"""Scalability tests for shuffle counts, predicate pushdown and data skew handling."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import loadbay
from loadbay import NO_DUPLICATES, load
from loadbay.functions.joins import lookup_join
from loadbay.functions.ordering import with_row_index, with_previous_row
from loadbay.jobs import modelling, planned_loads, sharding
from loadbay.operators.merge import get_latest_versions
from tests.helpers import assert_rows_equal, get_query_plan, settings

PRESERVE_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.minPartitionNum": "8",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(0, 6000, 1, 12).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_tasks_per_stage(spark, action):
    sc = spark.sparkContext
    job_group = f"watched {id(action)}"
    tracker = sc.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup(job_group))
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(
        tracker.getJobInfo,
        sorted(set(tracker.getJobIdsForGroup(job_group)) - existing_job_ids),
    )
    return [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]


@pytest.mark.parametrize("nodes", [None, 5])
def test_bulk_load_runs_in_one_stage_without_shuffle(spark, tmp_path, skewed, nodes):
    address = (
        [f"{tmp_path}/{node_no}/depot" for node_no in range(nodes)]
        if nodes
        else str(tmp_path)
    )
    assert count_tasks_per_stage(
        spark, lambda: load(skewed, loadbay.connect(spark, address).table("rows"))
    ) == [12]


def test_no_duplicates_load_evaluates_input_once(spark, database):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_calls(value):
        call_count.add(1)
        return value

    load(
        spark.range(50).select(count_calls("id").alias("id")),
        database.table("numbers"),
        reliabilityLevel=NO_DUPLICATES,
    )
    assert call_count.value == 50


def test_filters_and_projections_are_pushed_down_unless_disabled(folders, skewed):
    table = folders.table("rows")
    load(skewed, table)
    plan = get_query_plan(table.read('"id" > 5').select("id"))
    assert "GreaterThan(id,5)" in plan and "ReadSchema: struct<id:bigint>" in plan
    assert "PushedFilters" not in get_query_plan(
        table.read(pushDownPredicate=False).filter("id > 5")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_broadcasts_small_dimension_and_splits_hot_keys_otherwise(
    spark, skewed, how
):
    dim_df = (
        spark.range(6000)
        .union(spark.range(3))
        .selectExpr("id AS key", "-id AS attribute")
    )
    broadcast_df = lookup_join(skewed, dim_df, "key", how)
    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_query_plan(broadcast_df)
    with settings(spark, PRESERVE_PARTITIONS_CONF):
        sort_merge_df = lookup_join(
            skewed, dim_df, "key", how, broadcast_bytes=1000, rows_per_task=100
        )
        assert "SortMergeJoin" in get_query_plan(sort_merge_df)
        assert_rows_equal(sort_merge_df.select(*broadcast_df.columns), broadcast_df)
        assert get_max_partition_fraction(sort_merge_df) < 1 / 3


def test_row_indexing_is_distributed_across_partitions(spark, skewed):
    sorted_rows = sorted(
        skewed.collect(), key=lambda row: (row.key is not None, row.key, -row.id)
    )
    with settings(spark, PRESERVE_PARTITIONS_CONF):
        indexed_df = with_row_index(skewed, ["key", F.desc("id")], "place")
        assert_rows_equal(
            indexed_df, [(*row, index) for index, row in enumerate(sorted_rows)]
        )
        assert get_max_partition_fraction(indexed_df) < 1 / 3


def test_with_previous_row_splits_hot_key_across_partitions(spark, skewed):
    sorted_rows = sorted(
        skewed.collect(), key=lambda row: (row.key is not None, row.key, row.id)
    )
    previous_by_row = {
        row: prev_row
        for prev_row, row in pairwise(sorted_rows)
        if prev_row.key == row.key
    }
    with settings(spark, PRESERVE_PARTITIONS_CONF):
        lagged_df = with_previous_row(skewed, "key", ["id"], "previous")
        assert_rows_equal(
            lagged_df, [(*row, previous_by_row.get(row)) for row in sorted_rows]
        )
        partitions_df = (
            lagged_df.withColumn("task", F.spark_partition_id())
            .filter("previous.key = 0")
            .select("task")
        )
        assert partitions_df.distinct().count() > 1


def test_lookup_join_size_check_does_not_recompute_dimension(spark, skewed):
    call_count = spark.sparkContext.accumulator(0)
    count_calls = F.udf(lambda value: call_count.add(1) or value, "bigint")
    assert (
        lookup_join(
            skewed,
            spark.range(5).select(count_calls("id").alias("key")),
            "key",
            "inner",
        ).count()
        == 2002
    )
    assert call_count.value == 5


def test_readiness_report_scans_planned_loads_once(spark, sample_dir):
    assert (
        get_query_plan(planned_loads.load_readiness_report(spark, sample_dir)).count(
            "load_requests.parquet"
        )
        == 1
    )


def test_get_latest_versions_uses_partial_aggregation(skewed):
    assert "partial_max" in get_query_plan(get_latest_versions(skewed, "key", ["id"]))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (planned_loads.load_option_validation, 0),
        (planned_loads.table_name_resolution, 0),
        (planned_loads.load_write_plan, 0),
        (planned_loads.load_column_mapping, 0),
        (planned_loads.load_schema_check_report, 0),
        (planned_loads.load_readiness_report, 0),
        (modelling.report_feature_rows, 0),
        (sharding.replica_drift_audit, 2),
        (sharding.sharded_load_reconcile, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_reports_avoid_unnecessary_shuffles(spark, sample_dir, job, shuffles):
    plan = get_query_plan(job(spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython|Window", plan)
