"""Bulk loads of the large fact table `store_sales`, and the tables derived from it."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe
from loadbay.functions.times import SECONDS_PER_DAY, julian_day_to_date
from loadbay.jobs.workspace import (
    create_temp_database,
    require_no_staging,
    read_source,
    create_table_from_dataframe,
)
from loadbay.operators.load import StagedLoad, load, load_verified, publish_deliveries
from loadbay.operators.timing import benchmark_overwrites
from loadbay.parallel import ensure_min_partitions, parallel_map, run_in_parallel
from loadbay.plans.options import BEST_EFFORT, NO_DUPLICATES
from loadbay.plans.replacement import RowsWhere
from loadbay.targets.base import Table

# The Julian day numbers of the first and last day of 2023.
START_OF_2023 = 2459946
END_OF_2023 = 2460310
SOLD_BEFORE_2023 = f"coalesce(ss_sold_date_sk < {START_OF_2023}, false)"

# 365-day partitions, one of which is exactly 2023. Dates over 50 years away are clamped to the first or last partition.
YEARLY_PARTITION_EXPR = f'LEAST(GREATEST(FLOOR((CAST("ss_sold_date_sk" AS BIGINT) - {START_OF_2023}) / 365), -50), 50)'

LINE_KEY = ("ss_ticket_number", "ss_item_sk")
NARROW_COLUMNS = (*LINE_KEY, "ss_sold_date_sk", "ss_customer_sk", "ss_net_paid")
NUM_WRITERS = 4

SUMMARY_SCHEMA = (
    "ss_customer_sk bigint, line_count bigint not null, ticket_count bigint not null, "
    "net_paid decimal(17,2), first_sale date, last_sale date"
)

# Options for loads that run with concurrent readers. Only the first scenario exposes partial writes.
ISOLATION_OPTIONS = ("reliabilityLevel", "tableLock", "queryTimeout")
ISOLATION_SCENARIOS = (
    (BEST_EFFORT, False, 0),
    (BEST_EFFORT, True, 0),
    (NO_DUPLICATES, False, 0),
    (NO_DUPLICATES, True, SECONDS_PER_DAY),
)
POLL_INTERVAL_SECONDS = 0.2


def net_paid() -> Column:
    return F.sum("ss_net_paid").alias("net_paid")


def store_sales_bulk_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the sales table using the fastest method: recreate it and write all partitions to it directly."""
    sales_df = read_source(spark, data_dir, "store_sales")
    table = create_table_from_dataframe(
        sales_df.filter(SOLD_BEFORE_2023), "store_sales"
    )
    load(sales_df, table, "overwrite", tableLock=True)
    table.vacuum()
    return table.read()


ALL_SALES_SQL = "SELECT * FROM store_sales"


def store_sales_overwrite_no_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Atomically overwrite the sales table, loading each source row exactly once.

    Simulates a restart: a previous attempt leaves staging data behind, and the later part is staged twice.
    """
    sales_df = read_source(spark, data_dir, "store_sales")
    earlier_df = sales_df.filter(SOLD_BEFORE_2023)
    later_df = sales_df.filter(f"NOT {SOLD_BEFORE_2023}")
    table = create_table_from_dataframe(earlier_df, "store_sales")
    StagedLoad(sales_df, table, "overwrite", loadId="full reload").add(
        "undated", sales_df.filter("ss_sold_date_sk IS NULL")
    )
    with StagedLoad(sales_df, table, "overwrite", loadId="full reload") as staged_load:

        def stage_later_sales_twice() -> None:
            staged_load.add("later", later_df)
            staged_load.add("later", later_df)

        run_in_parallel(
            spark,
            lambda: staged_load.add("earlier", earlier_df),
            stage_later_sales_twice,
        )
        staged_load.publish()
    require_no_staging(table)
    table.vacuum()
    return table.read()


def store_sales_load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark sales table overwrites with Spark's built-in writer and at each reliability level, three runs each."""
    return benchmark_overwrites(
        read_source(spark, data_dir, "store_sales"),
        create_temp_database(spark).table("store_sales"),
    )


def partition_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales with at most four writers, and reconcile their row counts with the source and target."""
    table = create_temp_database(spark).table("store_sales")
    result = load_verified(
        ensure_min_partitions(
            read_source(spark, data_dir, "store_sales"), 2 * NUM_WRITERS
        ),
        table,
        numPartitions=NUM_WRITERS,
    )
    rows = [
        (
            writer_no,
            result.rows_by_writer[writer_no],
            result.source_rows,
            result.table_rows,
        )
        for writer_no in range(NUM_WRITERS)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "partition_no int, rows_written bigint, source_rows bigint, target_rows bigint",
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches idempotently: stop after staging the second, then rerun the whole load twice."""
    sales_df = read_source(spark, data_dir, "store_sales").select(*NARROW_COLUMNS)
    date_key = F.col("ss_sold_date_sk")
    period_filters = {
        "history": date_key < START_OF_2023,
        "recent": date_key >= START_OF_2023,
        "undated": date_key.isNull(),
    }
    batches = {
        name: sales_df.filter(condition).withColumn("delivery", F.lit(name))
        for name, condition in period_filters.items()
    }
    table = create_temp_database(spark).create_table(
        "store_sales", batches["history"].schema
    )

    publish_deliveries({"history": batches["history"]}, table)
    StagedLoad(batches["recent"], table, "append", loadId="recent").add(
        "all", batches["recent"]
    )

    publish_deliveries(batches, table)
    publish_deliveries(batches, table)
    require_no_staging(table)
    return table.read()


SALES_BY_DELIVERY_SQL = f"""
    SELECT {", ".join(NARROW_COLUMNS)},
        CASE WHEN ss_sold_date_sk IS NULL THEN 'undated' WHEN {SOLD_BEFORE_2023} THEN 'history' ELSE 'recent' END
            AS delivery
    FROM store_sales"""


def sales_period_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically replace the 2023 sales with their deduplicated rows, leaving other years unchanged."""
    sales_df = read_source(spark, data_dir, "store_sales").select(*NARROW_COLUMNS)
    table = create_table_from_dataframe(
        sales_df, "store_sales", slice_by=YEARLY_PARTITION_EXPR
    )
    year_filter = f'"ss_sold_date_sk" BETWEEN {START_OF_2023} AND {END_OF_2023}'
    load(
        table.read(year_filter).distinct(),
        table,
        "append",
        replacing=RowsWhere(year_filter),
        reliabilityLevel=NO_DUPLICATES,
    )
    require_no_staging(table)
    table.vacuum()
    return table.read()


SALES_WITH_CLEAN_2023_SQL = f"""
    SELECT {", ".join(NARROW_COLUMNS)} FROM store_sales
    QUALIFY row_number() OVER (PARTITION BY ss_ticket_number, ss_item_sk) = 1
        OR NOT coalesce(ss_sold_date_sk BETWEEN {START_OF_2023} AND {END_OF_2023}, false)"""


def customer_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales per customer, and atomically overwrite the serving table with the result.

    To handle data skew, rows are aggregated by line item, then by customer and ticket, and only then by customer.
    Even a customer with a third of all line items contributes just one row per task to the final aggregation.
    """
    line_items_df = (
        read_source(spark, data_dir, "store_sales").select(*NARROW_COLUMNS).distinct()
    )
    sold_date = julian_day_to_date(F.col("ss_sold_date_sk"))
    summary_df = line_items_df.groupBy("ss_customer_sk").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("ss_ticket_number").alias("ticket_count"),
        net_paid(),
        F.min(sold_date).alias("first_sale"),
        F.max(sold_date).alias("last_sale"),
    )
    serving_table = create_temp_database(spark).create_table(
        "customer_summary", SUMMARY_SCHEMA
    )
    load(
        summary_df,
        serving_table,
        "overwrite",
        truncate=True,
        reliabilityLevel=NO_DUPLICATES,
    )
    return serving_table.read()


CUSTOMER_SUMMARY_SQL = """
    SELECT ss_customer_sk, count(*) AS line_count, count(DISTINCT ss_ticket_number) AS ticket_count,
        sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid, min(sold) AS first_sale, max(sold) AS last_sale
    FROM (
        SELECT DISTINCT *, if(ss_sold_date_sk BETWEEN 1721426 AND 5373484, ss_sold_date_sk, NULL) AS day_no,
            DATE '1970-01-01' + (day_no - 2440588) AS sold
        FROM store_sales)
    GROUP BY ss_customer_sk"""


def isolated_load_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append recent sales while a reader polls the row count, at each reliability level, with and without a table lock.

    `partial_reads` is the number of reads that matched neither the pre-load nor the post-load row count.
    """
    sales_df = read_source(spark, data_dir, "store_sales").select(*NARROW_COLUMNS)

    def run_scenario(scenario: tuple[str, bool, int]) -> tuple:
        table = create_table_from_dataframe(
            sales_df.filter(SOLD_BEFORE_2023), "store_sales"
        )
        options = dict(zip(ISOLATION_OPTIONS, scenario))
        count_before = table.count()
        observed_counts = _poll_counts_during_load(
            sales_df.filter(f"NOT {SOLD_BEFORE_2023}"), table, options
        )
        count_after = table.count()
        return (
            *scenario,
            count_before,
            count_after,
            sum(count not in (count_before, count_after) for count in observed_counts),
        )

    options_schema = "reliability_level string, table_lock boolean, timeout_seconds int"
    schema = (
        f"{options_schema}, rows_before bigint, rows_after bigint, partial_reads int"
    )
    return create_small_dataframe(
        spark, parallel_map(spark, run_scenario, ISOLATION_SCENARIOS), schema
    )


def _poll_counts_during_load(df: DataFrame, table: Table, options: dict) -> list[int]:
    load_finished = threading.Event()

    def write() -> None:
        try:
            load(df, table, "append", **options)
        finally:
            load_finished.set()

    def poll_counts() -> list[int]:
        counts = [table.count()]
        while not load_finished.wait(POLL_INTERVAL_SECONDS):
            counts.append(table.count())
        return counts

    return run_in_parallel(table.spark, write, poll_counts)[1]
