"""Jobs that show how save modes, write options and table identifiers affect the target table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.connector import read, save
from loadbay.errors import InvalidOption, SchemaMismatch, TableExists
from loadbay.functions.frames import map_lookup, create_small_dataframe, union_all
from loadbay.jobs.workspace import (
    new_address,
    create_temp_database,
    refused,
    require_no_staging,
    read_source,
    create_table_from_dataframe,
)
from loadbay.operators.load import load
from loadbay.parallel import parallel_map
from loadbay.plans.options import NO_DUPLICATES
from loadbay.plans.save_modes import Action

MODES = ("append", "overwrite", "errorifexists", "ignore")
OUTCOMES = {
    Action.CREATE: "created",
    Action.APPEND: "appended",
    Action.RECREATE: "replaced",
    Action.SKIP: "skipped",
}
RECORDED_BEFORE_JULY = "coalesce(record_time < 1656633600, false)"

CONFIGURED_CALLS = (
    ("overwrite", {}),
    ("append", {"RELIABILITYLEVEL": "NO_DUPLICATES", "tablelock": "true"}),
    ("overwrite", {"numPartitions": "0"}),
    ("overwrite", {"isolationLevel": "NONE"}),
    ("append", {"reliabilityLevel": "SOMETIMES"}),
    (
        "append",
        {"numPartitions": "2", "batchsize": "500", "isolationLevel": "SERIALIZABLE"},
    ),
)

# Equivalent identifiers for each of three tables. The first is used to overwrite the table, the rest to append.
TABLE_NAME_VARIANTS = (
    ("ledger", "[ledger]", "dbo.ledger", "[depot].[dbo].[ledger]"),
    ("stage.ledger",),
    ("[stage.ledger]",),
)


def save_mode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newer warnings in each save mode, to both a missing table and one holding the older warnings."""
    warnings_df = read_source(spark, data_dir, "geo_warnings")
    database = create_temp_database(spark)

    def run_scenario(scenario: tuple[str, bool]) -> DataFrame:
        mode, table_exists = scenario
        table = database.table(f"{mode}_{'existing' if table_exists else 'absent'}")
        if table_exists:
            load(warnings_df.filter(RECORDED_BEFORE_JULY), table)
        try:
            outcome = OUTCOMES[
                load(
                    warnings_df.filter(f"NOT {RECORDED_BEFORE_JULY}"), table, mode
                ).action
            ]
        except TableExists:
            outcome = "refused"
        return table.read().selectExpr(
            f"'{mode}' AS save_mode",
            f"{table_exists} AS existed",
            f"'{outcome}' AS outcome",
            "count(*) AS row_count",
            "min(record_time) AS first_time",
            "max(record_time) AS last_time",
        )

    return union_all(parallel_map(spark, run_scenario, product(MODES, (False, True))))


SAVE_MODE_OUTCOMES_SQL = f"""
    SELECT save_mode, existed, outcome, count(warning_id) AS row_count,
        min(record_time) AS first_time, max(record_time) AS last_time
    FROM (VALUES ('append', false, 'created'), ('overwrite', false, 'created'), ('errorifexists', false, 'created'),
        ('ignore', false, 'created'), ('append', true, 'appended'), ('overwrite', true, 'replaced'),
        ('errorifexists', true, 'refused'), ('ignore', true, 'skipped')) trials(save_mode, existed, outcome)
    LEFT JOIN geo_warnings ON outcome = 'appended' OR {RECORDED_BEFORE_JULY} = (outcome IN ('refused', 'skipped'))
    GROUP BY ALL"""


def overwrite_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of scores with case reports. Without `truncate`, both the schema and the data are replaced."""
    table = create_table_from_dataframe(
        read_source(spark, data_dir, "staged_scores"), "daily_counts"
    )
    columns = (
        "report_id",
        "date_rep",
        "cases",
        "deaths",
        "countries_and_territories AS country_name",
    )
    load(
        read_source(spark, data_dir, "case_reports").selectExpr(*columns),
        table,
        "overwrite",
    )
    return table.read()


REPORT_COUNTS_SQL = """
    SELECT report_id, date_rep, cases, deaths, countries_and_territories AS country_name FROM case_reports"""


def overwrite_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a table, preserving its generated column. A schema mismatch fails before truncation."""
    schema = "entry_id bigint, entry_number int, entry_word string, doubled bigint"
    doubled_expr = 'CAST("entry_number" AS BIGINT) * 2'
    table = create_temp_database(spark).create_table(
        "entries", schema, generated={"doubled": doubled_expr}
    )
    entries_df = read_source(spark, data_dir, "entries")
    base_columns = ("entry_id", "entry_number", "entry_word")
    load(entries_df.filter("year_text = '2023'").select(*base_columns), table, "append")
    load(
        entries_df.filter("year_text IS DISTINCT FROM '2023'").select(*base_columns),
        table,
        "overwrite",
        truncate=True,
    )
    with refused(SchemaMismatch, naming="remark"):
        load(
            entries_df.select(*base_columns, "remark"),
            table,
            "overwrite",
            truncate=True,
        )
    return table.read()


ENTRIES_OF_OTHER_YEARS_SQL = """
    SELECT entry_id, entry_number, entry_word, entry_number::BIGINT * 2 AS doubled
    FROM entries WHERE year_text IS DISTINCT FROM '2023'"""


def empty_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, truncate or append to a table with an empty batch, and check each table in the catalog."""
    warnings_df = read_source(spark, data_dir, "geo_warnings")
    database = create_temp_database(spark)
    modes = {"created": "overwrite", "emptied": "overwrite", "kept": "append"}

    def load_empty_and_count(name: str) -> int:
        table = (
            database.table(name)
            if name == "created"
            else create_table_from_dataframe(warnings_df, name, database)
        )
        load(
            warnings_df.filter("false"),
            table,
            modes[name],
            truncate=name == "emptied",
            reliabilityLevel=NO_DUPLICATES,
        )
        require_no_staging(table)
        return table.count()

    row_counts = dict(zip(modes, parallel_map(spark, load_empty_and_count, modes)))
    columns_df = database.catalog().selectExpr(
        "db_table AS target", "col_pos", "lower(col_name) AS col_name"
    )
    return columns_df.withColumn(
        "row_count", map_lookup(row_counts, F.col("target")).cast("bigint")
    )


TABLES_AFTER_EMPTY_DELIVERY_SQL = """
    SELECT target, unnest(range(1, 7))::INTEGER AS col_pos,
        unnest(['warning_id', 'record_time', 'geography', 'warning_level', 'trend', 'recovery_month']) AS col_name,
        if(target = 'kept', (SELECT count(*) FROM geo_warnings), 0) AS row_count
    FROM (VALUES ('created'), ('emptied'), ('kept')) targets(target)"""


def configured_load_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run loads configured only by a save mode and string options. Invalid options are rejected before any write."""
    warnings_df = read_source(spark, data_dir, "geo_warnings")
    target_options = {"url": new_address(spark), "dbtable": "warnings"}
    results = []
    for call_no, (mode, options) in enumerate(CONFIGURED_CALLS, 1):
        try:
            outcome = (
                "loaded",
                None,
                save(warnings_df, mode, target_options | options).rows_written,
            )
        except InvalidOption as error:
            outcome = "refused", error.key, 0
        results.append((call_no, *outcome, read(spark, target_options).count()))
    schema = "call_no int, outcome string, bad_option string, rows_written bigint, table_rows bigint"
    return create_small_dataframe(spark, results, schema)


CONFIGURED_CALL_OUTCOMES_SQL = """
    SELECT call_no, if(bad_option IS NULL, 'loaded', 'refused') AS outcome, bad_option,
        if(bad_option IS NULL, (SELECT count(*) FROM geo_warnings), 0) AS rows_written,
        copies * (SELECT count(*) FROM geo_warnings) AS table_rows
    FROM (VALUES (1, NULL, 1), (2, NULL, 2), (3, 'numpartitions', 2), (4, 'isolationlevel', 2),
        (5, 'reliabilitylevel', 2), (6, NULL, 3)) calls(call_no, bad_option, copies)"""


def multipart_name_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load using one- to three-part identifiers, with and without brackets, and summarize the resulting tables."""
    entries_df = read_source(spark, data_dir, "entries")
    database = create_temp_database(spark)

    def load_name_variants(names: tuple[str, ...]) -> None:
        load(entries_df, database.table(names[0]), "overwrite")
        parallel_map(
            spark,
            lambda name: load(entries_df, database.table(name), "append"),
            names[1:],
        )

    parallel_map(spark, load_name_variants, TABLE_NAME_VARIANTS)
    return union_all(
        table.read().select(
            F.lit(table.name.schema).alias("db_schema"),
            F.lit(table.name.table).alias("db_table"),
            F.count("*").alias("row_count"),
            F.sum("entry_number").alias("number_sum"),
        )
        for table in database.tables()
    )


LEDGER_TOTALS_SQL = """
    SELECT db_schema, db_table, copies * (SELECT count(*) FROM entries) AS row_count,
        (copies * (SELECT sum(entry_number) FROM entries))::BIGINT AS number_sum
    FROM (VALUES ('dbo', 'ledger', 4), ('stage', 'ledger', 1), ('dbo', 'stage.ledger', 1))
        ledgers(db_schema, db_table, copies)"""
