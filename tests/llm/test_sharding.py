import re
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.llm.sharding import HashRing, assign_shards
from tests.helpers import assert_rows_equal, get_query_plan, settings
from tests.llm.corpus import with_conflicting_columns

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_assign_shards(df, ring):
    keys = sorted(df.select(F.xxhash64("doc_id"), "doc_id").collect())
    capacities = ring.capacities(len(keys))
    shard_sizes = Counter()
    for key_hash, doc_id in keys:
        start = bisect_left(ring.points, (key_hash,))
        clockwise_shards = (
            shard for _, shard in ring.points[start:] + ring.points[:start]
        )
        shard = next(
            shard
            for shard in clockwise_shards
            if shard_sizes[shard] < capacities[shard]
        )
        yield doc_id, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


@pytest.mark.parametrize(
    "ring",
    [
        HashRing(8),
        HashRing(5, virtual_nodes=1),
        HashRing(7, virtual_nodes=3, slack=0.1),
        HashRing(1),
    ],
)
def test_shard_assignment_matches_sequential_reference(spark, ring):
    df = spark.range(-500, 503, 1, 5).toDF("doc_id")
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(df, ring)
    assert_rows_equal(sharded_df, reference_assign_shards(df, ring))
    assert not re.search("Python|Arrow|Window|Join", get_query_plan(sharded_df))


def test_adding_shard_moves_few_keys_between_existing_shards(spark):
    df = spark.range(9000).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, HashRing(count)).select("doc_id", "shard").collect())
        for count in (8, 9)
    )
    assert Counter(after.values()) == dict.fromkeys(range(9), 1000)
    assert sum(before[key] != after[key] for key in before) < 1500


@pytest.mark.parametrize("count", [0, 3, 901])
def test_null_and_duplicate_keys_produce_balanced_shards_with_contiguous_slots(
    spark, count
):
    df = spark.range(0, count, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    )
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(with_conflicting_columns(df, "shard"), HashRing(8))
    assert_rows_equal(
        sharded_df.select("shard", "slot"), [(i % 8, i // 8) for i in range(count)]
    )
    assert_rows_equal(sharded_df.drop("shard", "slot"), with_conflicting_columns(df))
