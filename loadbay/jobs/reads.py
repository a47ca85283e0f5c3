"""Database read jobs: range partitioning, predicate and query pushdown, custom schemas and file exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.frames import union_with_label
from loadbay.jobs.sales import (
    LINE_KEY,
    NARROW_COLUMNS,
    START_OF_2023,
    YEARLY_PARTITION_EXPR,
    net_paid,
)
from loadbay.jobs.workspace import (
    create_temp_database,
    new_temp_path,
    read_source,
    create_table_from_dataframe,
)
from loadbay.operators.load import load
from loadbay.operators.profile import profile_text_columns
from loadbay.parallel import parallel_map
from loadbay.sources import ranges
from loadbay.sources.exports import Export, IncrementalExtract
from loadbay.sources.text_match import read_matching
from loadbay.targets.base import Database, Table

# Config key for a statement that each connection in `parallel_range_read` runs before reading.
SESSION_INIT_SETTING = "spark.loadbay.jobs.sessionInitStatement"

START_OF_2020 = 2458850
TEXT_COLUMNS = ("entry_word", "remark", "year_text", "month_text")

# Filter values that must be matched literally rather than interpreted as patterns or SQL.
REMARK_FILTERS = (
    ("equals", "{limit 12}"),
    ("contains", "''"),
    ("contains", "%"),
    ("contains", "_"),
    ("contains", "\\"),
    ("starts_with", "'); --"),
)


def parallel_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales in four parallel date ranges and aggregate each. The partition bounds do not filter rows."""
    table = _stored(
        spark, data_dir, "store_sales", slice_by=YEARLY_PARTITION_EXPR, slices_rise=True
    )
    sales = ranges.read_ranges(
        table,
        ranges.build_key_ranges(
            "ss_sold_date_sk",
            ranges.compute_equal_width_bounds(START_OF_2020, START_OF_2023, 4),
        ),
        fetchSize=10_000,
        queryTimeout=0,
        sessionInitStatement=spark.conf.get(SESSION_INIT_SETTING, None),
    )
    return sales.groupBy(ranges.RANGE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("ss_sold_date_sk")).alias("null_dates"),
        F.min("ss_sold_date_sk").alias("first_date_sk"),
        F.max("ss_sold_date_sk").alias("last_date_sk"),
        net_paid(),
    )


SALES_BY_RANGE_SQL = """
    SELECT CASE WHEN ss_sold_date_sk >= 2459672 THEN 3 WHEN ss_sold_date_sk >= 2459398 THEN 2
            WHEN ss_sold_date_sk >= 2459124 THEN 1 ELSE 0 END AS range_no,
        count(*) AS row_count, count(*) - count(ss_sold_date_sk) AS null_dates, min(ss_sold_date_sk) AS first_date_sk,
        max(ss_sold_date_sk) AS last_date_sk, sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid
    FROM store_sales GROUP BY range_no"""


def balanced_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer key bounds that split the sales into 16 balanced ranges for a parallel read."""
    return ranges.compute_quantile_bounds(
        read_source(spark, data_dir, "store_sales"), "ss_customer_sk", 16
    )


def balanced_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales in 16 balanced ranges by customer and ticket, to avoid skew from large customers."""
    table = _stored(spark, data_dir, "store_sales")
    predicates = ranges.build_balanced_predicates(
        table.read(), ["ss_customer_sk", "ss_ticket_number"], 16
    )
    return ranges.read_ranges(table, predicates).select(
        *NARROW_COLUMNS, ranges.RANGE_COLUMN
    )


def filtered_column_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected columns of large sales that are loss-making or unpromoted, with and without predicate pushdown."""
    table = _stored(spark, data_dir, "store_sales")
    predicate = "ss_quantity > 20 AND ss_store_sk <> 1 AND (ss_net_profit < 0 OR ss_promo_sk IS NULL)"
    reads = {
        pushdown: table.read(pushDownPredicate=pushdown)
        .filter(predicate)
        .select(*NARROW_COLUMNS)
        for pushdown in (True, False)
    }
    return union_with_label("pushed", reads)


FILTERED_SALES_SQL = f"""
    SELECT unnest([true, false]) AS pushed, {", ".join(NARROW_COLUMNS)} FROM store_sales
    WHERE ss_quantity > 20 AND ss_store_sk <> 1 AND (ss_net_profit < 0 OR ss_promo_sk IS NULL)"""


def table_top_n_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 least profitable sales lines. Each task emits only its local top 1,000."""
    sales = (
        _stored(spark, data_dir, "store_sales")
        .read()
        .select(*LINE_KEY, "ss_customer_sk", "ss_net_profit")
    )
    return _get_top_n_rows(sales, 1000, F.asc_nulls_last("ss_net_profit"), *LINE_KEY)


LEAST_PROFITABLE_SALES_SQL = """
    SELECT row_number() OVER (ORDER BY ss_net_profit NULLS LAST, ss_ticket_number, ss_item_sk)::INTEGER AS place,
        ss_ticket_number, ss_item_sk, ss_customer_sk, ss_net_profit
    FROM store_sales QUALIFY place <= 1000"""


def pushed_query_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push down two queries, so that the database filters the entries with its native functions."""
    database = _stored(spark, data_dir, "entries").database
    predicates = {
        "over_100": '"entry_number" > 100',
        "five_letters": f'{database.dialect.length_function}(RTRIM("entry_word")) = 5',
    }
    query_prefix = (
        'SELECT "entry_id", "entry_number", "entry_word" FROM "entries" WHERE '
    )
    return union_with_label(
        "query_name",
        {
            name: database.query(query_prefix + predicate)
            for name, predicate in predicates.items()
        },
    )


QUERIED_ENTRIES_SQL = """
    SELECT 'over_100' AS query_name, entry_id, entry_number, entry_word FROM entries WHERE entry_number > 100
    UNION ALL
    SELECT 'five_letters', entry_id, entry_number, entry_word FROM entries WHERE length(rtrim(entry_word, ' ')) = 5"""


def pushed_top_n_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push down a join of the top 1,000 entries to `typed_rows`, fetching only the top 100 results."""
    database = create_temp_database(spark)
    parallel_map(
        spark,
        lambda name: _stored(spark, data_dir, name, database),
        ("entries", "typed_rows"),
    )
    limit_clause = database.dialect.first_rows
    joined_df = database.query(f"""
        SELECT t."row_id", e."entry_id", e."entry_number", t."v_money"
        FROM (
            SELECT "entry_id", "entry_number" FROM "entries"
            ORDER BY CASE WHEN "entry_number" IS NULL THEN 1 ELSE 0 END, "entry_number" DESC, "entry_id"
            {limit_clause(1000)}
        ) e
        JOIN "typed_rows" t ON t."entry_id" = e."entry_id"
        ORDER BY CASE WHEN t."v_money" IS NULL THEN 1 ELSE 0 END, t."v_money" DESC, t."row_id"
        {limit_clause(100)}""")
    return _get_top_n_rows(joined_df, 100, F.desc_nulls_last("v_money"), "row_id")


TOP_ENTRY_PAIRS_SQL = """
    SELECT row_number() OVER (ORDER BY v_money DESC NULLS LAST, row_id)::INTEGER AS place,
        row_id, entry_id, entry_number, v_money
    FROM (FROM entries ORDER BY entry_number DESC NULLS LAST, entry_id LIMIT 1000) JOIN typed_rows USING (entry_id)
    QUALIFY place <= 100"""


def literal_text_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the entries' remarks by literal matches on quotes, braces, wildcards and SQL fragments."""
    table = _stored(spark, data_dir, "entries")
    matches = {
        index: read_matching(table, "remark", match_type, text)
        for index, (match_type, text) in enumerate(REMARK_FILTERS, 1)
    }
    return union_with_label("probe_no", matches).select(
        "probe_no", "entry_id", "remark"
    )


FILTERED_REMARKS_SQL = r"""
    SELECT unnest(list_where([1, 2, 3, 4, 5, 6], [remark = '{limit 12}', contains(remark, ''''''),
        contains(remark, '%'), contains(remark, '_'), contains(remark, '\'), starts_with(remark, '''); --')]))
        AS probe_no, entry_id, remark
    FROM entries WHERE remark IS NOT NULL"""


def custom_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table with Spark type overrides for five columns, without altering the table."""
    columns = "row_id", "v_small", "v_int", "v_big", "v_money", "v_date", "v_flag"
    table = create_table_from_dataframe(
        read_source(spark, data_dir, "typed_rows").select(*columns), "typed_rows"
    )
    return table.read(
        customSchema="v_small int, v_int bigint, v_big decimal(20,0), v_money double, v_date string"
    )


RETYPED_VALUES_SQL = """
    SELECT row_id, v_small::INTEGER AS v_small, v_int::BIGINT AS v_int, v_big::DECIMAL(20, 0) AS v_big,
        v_money::VARCHAR::DOUBLE AS v_money, v_date::VARCHAR AS v_date, v_flag
    FROM typed_rows"""


def column_sizing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the entries' text columns to help choose bounded column types instead of unbounded text."""
    return profile_text_columns(read_source(spark, data_dir, "entries"), TEXT_COLUMNS)


def table_export_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the case reports to Parquet and JSON, partitioned by year, and read both exports back."""
    reports = _stored(spark, data_dir, "case_reports").read()
    exports = {
        file_format: Export(spark, new_temp_path(spark, "export"))
        for file_format in ("parquet", "json")
    }
    parallel_map(
        spark,
        lambda file_format: exports[file_format].replace(
            reports, file_format, "rep_year"
        ),
        exports,
    )
    columns = (
        "report_id",
        "rep_year",
        "date_rep",
        "cases",
        "deaths",
        "countries_and_territories",
        "load_date",
    )
    return union_with_label(
        "file_format",
        {name: export.read().select(*columns) for name, export in exports.items()},
    )


REPORTS_PER_FORMAT_SQL = """
    SELECT unnest(['parquet', 'json']) AS file_format,
        report_id, rep_year, date_rep, cases, deaths, countries_and_territories, load_date
    FROM case_reports"""


def incremental_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a table incrementally in three runs. The second stops before saving its watermark and is retried."""
    reports = read_source(spark, data_dir, "case_reports")
    run_number = F.expr(
        "CASE WHEN load_date >= TIMESTAMP_NTZ'2022-07-01' THEN 3 "
        "WHEN load_date >= TIMESTAMP_NTZ'2021-07-01' THEN 2 ELSE 1 END"
    )
    table = create_table_from_dataframe(reports.filter(run_number == 1), "case_reports")
    extract = IncrementalExtract(table, "load_date", new_temp_path(spark, "extract"))
    extract.run()

    load(reports.filter(run_number == 2), table, "append")
    extract.copy_new_rows()
    extract.run()

    load(reports.filter(run_number == 3), table, "append")
    extract.run()
    return extract.read().select("run_no", "report_id", "cases", "deaths", "load_date")


REPORTS_BY_RUN_SQL = """
    SELECT CASE WHEN load_date >= '2022-07-01' THEN 3 WHEN load_date >= '2021-07-01' THEN 2 ELSE 1 END AS run_no,
        report_id, cases, deaths, load_date
    FROM case_reports"""


def _stored(
    spark: SparkSession,
    data_dir: str,
    name: str,
    database: Database | None = None,
    **table_options,
) -> Table:
    return create_table_from_dataframe(
        read_source(spark, data_dir, name), name, database, **table_options
    )


def _get_top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows with their row number in `place`. The window processes only those `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )
