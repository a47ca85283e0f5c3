"""Jobs that load, read, audit and repair tables sharded across multiple nodes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.connector import connect
from loadbay.errors import (
    CountMismatch,
    NoSuchTable,
    PlacementRefused,
    ReadOnlyDatabase,
)
from loadbay.functions.frames import map_lookup, union_with_label
from loadbay.functions.joins import lookup_join
from loadbay.jobs.sales import net_paid
from loadbay.jobs.workspace import (
    NODES,
    new_address,
    create_temp_database,
    create_sharded_database,
    refused,
    require_no_staging,
    read_source,
    create_table_from_dataframe,
)
from loadbay.operators import audit, shards
from loadbay.operators.load import load
from loadbay.operators.merge import build_key_slice_expr
from loadbay.parallel import parallel_map, run_in_parallel
from loadbay.plans.options import (
    BY_ROW,
    NO_DUPLICATES,
    POLICIES,
    REPLICATED,
    ROUND_ROBIN,
)
from loadbay.targets.sharded import NODE_COLUMN, ShardedDatabase, ShardedTable

WARNING_COLUMNS = (
    "warning_id",
    "record_time",
    "geography",
    "warning_level",
    "trend",
    "recovery_month",
)
SALES_PARTITIONS = 10
WARNING_PARTITIONS = 8

_WARNING_SQL = ", ".join(WARNING_COLUMNS)


def round_robin_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute ten whole sales partitions round-robin across four nodes, and report totals per node and partition.

    Partitions are defined by an expression and may span multiple tasks, so no shuffle is needed.
    """
    partition_expr = f"CAST(pmod(ss_ticket_number, {SALES_PARTITIONS}) AS INT)"
    table = create_sharded_database(spark).table("store_sales")
    load(
        read_source(spark, data_dir, "store_sales"),
        table,
        dataPoolPartitionBy=partition_expr,
    )
    grouped_sales = table.read_nodes().groupBy(
        NODE_COLUMN, F.expr(partition_expr).alias("partition_no")
    )
    return grouped_sales.agg(F.count("*").alias("row_count"), net_paid())


SALES_BY_NODE_SQL = """
    SELECT partition_no % 4 AS node_no, partition_no, count(*) AS row_count,
        sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid
    FROM (SELECT *, ((ss_ticket_number % 10 + 10) % 10)::INTEGER AS partition_no FROM store_sales) GROUP BY ALL"""


def replicated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all warnings to four nodes. Writes incompatible with that layout leave the table unchanged."""
    warnings_df = read_source(spark, data_dir, "geo_warnings")
    table = create_sharded_database(spark).table("warnings")
    overwrite_options = {"dataPoolDistPolicy": REPLICATED, "truncate": True}
    load(warnings_df, table, "overwrite", dataPoolDistPolicy=REPLICATED)
    load(warnings_df, table, "overwrite", **overwrite_options)
    load(warnings_df, table, "append", dataPoolDistPolicy=REPLICATED)

    invalid_overrides = (
        {"dataPoolDistPolicy": ROUND_ROBIN},
        {"dataPoolDistPolicy": "HASH"},
        {"reliabilityLevel": NO_DUPLICATES},
    )
    for override in invalid_overrides:
        with refused(PlacementRefused):
            load(warnings_df, table, "overwrite", **overwrite_options | override)
    with refused(PlacementRefused, naming="no nodes"):
        load(
            warnings_df,
            create_sharded_database(spark, []).table("warnings"),
            "overwrite",
            **overwrite_options,
        )

    logical_count, *node_counts = parallel_map(
        spark, lambda target: target.count(), (table, *table.shards.values())
    )
    if set(node_counts) != {logical_count}:
        raise CountMismatch(
            f"{table.name} has {logical_count} rows, but its nodes have {node_counts}"
        )
    return table.read_nodes().select(NODE_COLUMN, *WARNING_COLUMNS)


WARNINGS_TWICE_ON_EACH_NODE_SQL = (
    "SELECT unnest([0, 0, 1, 1, 2, 2, 3, 3]) AS node_no, * FROM geo_warnings"
)


def reordered_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load DataFrames whose column order differs from the table's, on a single database and on four nodes."""
    schema = "geography string, record_time int, recovery_month int, trend string, warning_level string"
    warnings_df = read_source(spark, data_dir, "geo_warnings").select(
        *WARNING_COLUMNS[1:]
    )
    reordered_df = warnings_df.select(*reversed(warnings_df.columns))
    databases = {
        "single": create_temp_database(spark),
        "sharded": create_sharded_database(spark),
    }

    def load_target(target: str) -> DataFrame:
        table = databases[target].create_table("warnings", schema)
        load(warnings_df, table, "append")
        load(reordered_df, table, "overwrite", truncate=True)
        load(reordered_df, table, "append")
        return table.read()

    return union_with_label(
        "target", dict(zip(databases, parallel_map(spark, load_target, databases)))
    )


WARNINGS_TWICE_PER_TARGET_SQL = """
    SELECT unnest(['single', 'single', 'sharded', 'sharded']) AS target,
        geography, record_time, recovery_month, trend, warning_level
    FROM geo_warnings"""


def sharded_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a round-robin and a replicated table from their nodes, each as one logical table."""
    tables = parallel_map(
        spark, lambda policy: _restore_sharded_table(spark, data_dir, policy), POLICIES
    )
    return union_with_label(
        "dist_policy", {policy: table.read() for policy, table in zip(POLICIES, tables)}
    )


LOGICAL_TABLES_SQL = f"""
    SELECT dist_policy, {_WARNING_SQL} FROM node_copies
    QUALIFY dist_policy = 'ROUND_ROBIN'
        OR (dist_policy = 'REPLICATED' AND node_no = min(node_no) OVER (PARTITION BY dist_policy))"""


def replica_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose number of copies differs between nodes of the replicated table."""
    return audit.find_replica_drift(_copies(spark, data_dir, REPLICATED))


REPLICA_DRIFT_SQL = f"""
    WITH held AS (
        SELECT {_WARNING_SQL}, node_no, count(*) AS copies FROM node_copies WHERE dist_policy = 'REPLICATED'
        GROUP BY ALL),
    versions AS (
        SELECT {_WARNING_SQL}, list_resize(list(copies), (SELECT count(DISTINCT node_no) FROM held), 0) AS by_node
        FROM held GROUP BY {_WARNING_SQL})
    SELECT {_WARNING_SQL}, list_min(by_node) AS min_copies, list_max(by_node) AS max_copies,
        len(list_filter(by_node, lambda copies: copies = 0))::INTEGER AS nodes_lacking
    FROM versions WHERE min_copies <> max_copies"""


def replica_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums to find the `warning_id` ranges that each node of the replicated table must reload."""
    replicas_df = _copies(spark, data_dir, REPLICATED)
    return audit.find_mismatched_blocks(
        read_source(spark, data_dir, "geo_warnings"), replicas_df, "warning_id"
    )


_BLOCK_SQL = f"""
    warning_id - (warning_id & {audit.KEYS_PER_BLOCK - 1}) AS first_key, count(*) AS row_count,
    {", ".join(f"list_sort(list((warning_id, {name}))) AS {name}_values" for name in WARNING_COLUMNS)}"""
_DIFFERING_SQL = ", ".join(
    f"if(s.{n}_values IS DISTINCT FROM c.{n}_values, '{n}', NULL)"
    for n in WARNING_COLUMNS
)
DIFFERING_BLOCKS_SQL = f"""
    WITH held AS (SELECT node_no, {_BLOCK_SQL} FROM node_copies WHERE dist_policy = 'REPLICATED' GROUP BY 1, 2),
    wanted AS (
        SELECT unnest((SELECT list(DISTINCT node_no) FROM held)) AS node_no, *
        FROM (SELECT {_BLOCK_SQL} FROM geo_warnings GROUP BY 1))
    SELECT node_no, first_key, coalesce(s.row_count, 0) AS source_rows, coalesce(c.row_count, 0) AS stored_rows,
        concat_ws(',', {_DIFFERING_SQL}) AS differing_columns
    FROM wanted s FULL JOIN held c USING (node_no, first_key) WHERE differing_columns <> ''"""


def sharded_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the warnings to four nodes while one is read-only, then retry once it is writable.

    The first run loads three nodes and fails. The second loads only the fourth, so every warning is stored once.
    """
    warnings_df = read_source(spark, data_dir, "geo_warnings")
    database = create_sharded_database(spark)
    table = database.create_table("warnings", warnings_df.schema)
    degraded_database = ShardedDatabase(
        spark, {**database.nodes, NODES[-1]: database.nodes[NODES[-1]].replica()}
    )
    with refused(ReadOnlyDatabase):
        shards.append_once_per_node(
            warnings_df,
            degraded_database.table("warnings"),
            "all warnings",
            ["warning_id"],
        )
    shards.append_once_per_node(warnings_df, table, "all warnings", ["warning_id"])
    require_no_staging(table)
    return table.read()


ALL_WARNINGS_SQL = "SELECT * FROM geo_warnings"


def sharded_recorded_nodes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to and count one sharded table from four callers, each using a different node list.

    Reversed lists and extra nodes are corrected. An incomplete list is rejected, and the load is retried with all nodes.
    """
    warnings_df = read_source(spark, data_dir, "geo_warnings")
    addresses = [new_address(spark) for _ in NODES]

    def append_and_count(caller_no: int, caller_addresses: list[str]) -> int:
        table = connect(spark, caller_addresses).table("warnings")
        caller_df = warnings_df.select(F.lit(caller_no).alias("caller_no"), "*")
        load(
            caller_df,
            table,
            "append",
            dataPoolPartitionBy=f"pmod(warning_id, {WARNING_PARTITIONS})",
        )
        return table.count()

    counts_by_caller = {
        1: append_and_count(1, addresses),
        2: append_and_count(2, addresses[::-1]),
    }
    with refused(NoSuchTable, naming=f"nodes [{NODES[-1]}]"):
        append_and_count(3, addresses[:-1])
    counts_by_caller |= {
        3: append_and_count(3, addresses),
        4: append_and_count(4, [*addresses, new_address(spark)]),
    }
    target_df = connect(spark, addresses).table("warnings").read_nodes()
    return target_df.withColumn(
        "rows_seen", map_lookup(counts_by_caller, F.col("caller_no")).cast("bigint")
    )


WARNINGS_BY_CALLER_SQL = f"""
    SELECT caller_no::INTEGER AS caller_no, {_WARNING_SQL}, (warning_id & 3)::INTEGER AS node_no,
        caller_no * (SELECT count(*) FROM geo_warnings) AS rows_seen
    FROM (SELECT unnest(range(1, 5)) AS caller_no, * FROM geo_warnings)"""


def existing_node_tables_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register externally created and populated per-node tables as sharded tables, and append to them."""
    warnings_df = read_source(spark, data_dir, "geo_warnings")

    def register_and_append(policy: str) -> DataFrame:
        copies_df = _copies(spark, data_dir, policy)
        database = _create_nodes_for_copies(copies_df, NODES)

        def populate_node(node_no: int) -> None:
            create_table_from_dataframe(
                copies_df.filter(F.col(NODE_COLUMN) == node_no).drop(NODE_COLUMN),
                "warnings",
                database.nodes[node_no],
            )

        parallel_map(spark, populate_node, database.nodes)
        table = database.table("warnings")
        table.register_nodes(policy)
        with refused(PlacementRefused, naming=f"is {policy}"):
            load(
                warnings_df,
                table,
                "append",
                dataPoolDistPolicy=REPLICATED if policy == ROUND_ROBIN else ROUND_ROBIN,
            )
        load(
            warnings_df,
            table,
            "append",
            dataPoolDistPolicy=policy,
            dataPoolSpread=BY_ROW,
        )
        return table.read_nodes().select(NODE_COLUMN, *WARNING_COLUMNS)

    return union_with_label(
        "dist_policy",
        dict(zip(POLICIES, parallel_map(spark, register_and_append, POLICIES))),
    )


def sharded_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the round-robin table: reload missing, changed and duplicated warnings, and delete those not in the source."""
    table = _restore_sharded_table(spark, data_dir, ROUND_ROBIN, NODES)
    differences_df = shards.repair_table(
        read_source(spark, data_dir, "geo_warnings"), table, "warning_id"
    )
    repaired_df = table.read_nodes().join(differences_df, "warning_id", "left")
    action = F.when(F.isnull("problem"), "kept").otherwise("resent")
    return repaired_df.select(*WARNING_COLUMNS, action.alias("action"), NODE_COLUMN)


def sharded_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a best-effort load with its source, reporting missing, unknown, changed and duplicated warnings."""
    target_df = _copies(spark, data_dir, ROUND_ROBIN)
    return audit.find_load_differences(
        read_source(spark, data_dir, "geo_warnings"), target_df, "warning_id"
    )


LOAD_DIFFERENCES_SQL = """
    SELECT warning_id,
        CASE WHEN copies = 0 THEN 'missing' WHEN NOT known THEN 'unknown' WHEN matching_copies < copies THEN 'changed'
            WHEN copies > 1 THEN 'duplicated' END AS problem,
        copies, matching_copies
    FROM (
        SELECT coalesce(s.warning_id, c.warning_id) AS warning_id, count(s.warning_id) > 0 AS known,
            count(c.warning_id) AS copies,
            count(*) FILTER (s.warning_id = c.warning_id
                AND (s.record_time, s.geography, s.warning_level, s.trend, s.recovery_month) IS NOT DISTINCT FROM
                    (c.record_time, c.geography, c.warning_level, c.trend, c.recovery_month)) AS matching_copies
        FROM geo_warnings s
        FULL JOIN (FROM node_copies WHERE dist_policy = 'ROUND_ROBIN') c ON s.warning_id = c.warning_id GROUP BY 1)
    WHERE problem IS NOT NULL"""


def retry_duplicates_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by task retries from the round-robin table, rewriting it in place."""
    table = _restore_sharded_table(spark, data_dir, ROUND_ROBIN)
    shards.deduplicate_shards(table)
    return table.read_nodes()


DISTINCT_ROWS_ON_LOWEST_NODE_SQL = f"""
    SELECT {_WARNING_SQL}, min(node_no) AS node_no FROM node_copies WHERE dist_policy = 'ROUND_ROBIN' GROUP BY ALL"""


def reshard_to_more_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the round-robin table evenly across six nodes without dropping or adding rows."""
    target_table = create_sharded_database(spark, range(6)).table("warnings")
    shards.reshard(_restore_sharded_table(spark, data_dir, ROUND_ROBIN), target_table)
    return target_table.read_nodes()


def sharded_star_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts by continent from a round-robin table of scores and a replicated dimension."""
    database = create_sharded_database(spark)
    scores_table = database.table("scores")
    countries_table = database.table("countries")
    run_in_parallel(
        spark,
        lambda: load(
            read_source(spark, data_dir, "staged_scores"),
            scores_table,
            dataPoolSpread=BY_ROW,
        ),
        lambda: load(
            read_source(spark, data_dir, "dim_country"),
            countries_table,
            dataPoolDistPolicy=REPLICATED,
        ),
    )
    joined_df = lookup_join(
        scores_table.read(),
        countries_table.read().select("country_name", "continent"),
        "country_name",
    )
    return joined_df.groupBy("continent", "rep_year", "rep_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country_name").alias("countries"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.sum("prediction").alias("predicted_deaths"),
    )


MONTHS_BY_CONTINENT_SQL = """
    SELECT continent, rep_year, rep_month, count(*) AS row_count, count(DISTINCT country_name) AS countries,
        sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths, sum(prediction)::BIGINT AS predicted_deaths
    FROM staged_scores LEFT JOIN dim_country USING (country_name) GROUP BY ALL"""


def _copies(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    copies_df = read_source(spark, data_dir, "node_copies").filter(
        F.col("dist_policy") == policy
    )
    return copies_df.select(*WARNING_COLUMNS, NODE_COLUMN)


def _create_nodes_for_copies(
    copies_df: DataFrame, required_nodes: Iterable[int] = ()
) -> ShardedDatabase:
    """Create a sharded database over the nodes in `copies_df` and `required_nodes`, or `NODES` if both are empty."""
    node_numbers = {
        node_no for (node_no,) in copies_df.select(NODE_COLUMN).distinct().collect()
    }
    return create_sharded_database(
        copies_df.sparkSession, node_numbers.union(required_nodes) or NODES
    )


def _restore_sharded_table(
    spark: SparkSession, data_dir: str, policy: str, required_nodes: Iterable[int] = ()
) -> ShardedTable:
    """Create a sharded table and populate each node with its rows from `node_copies`."""
    copies_df = _copies(spark, data_dir, policy)
    table_options = {"policy": policy, "slice_by": build_key_slice_expr("warning_id")}
    table = _create_nodes_for_copies(copies_df, required_nodes).create_table(
        "warnings", copies_df.drop(NODE_COLUMN).schema, **table_options
    )
    shards.restore_nodes(copies_df, table)
    return table
