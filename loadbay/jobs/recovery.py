"""Jobs for migrating a database and restoring a table after a bad load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.workspace import (
    create_temp_database,
    new_temp_path,
    require_no_staging,
    read_source,
    create_table_from_dataframe,
)
from loadbay.operators.copying import copy_database
from loadbay.operators.load import publish_deliveries
from loadbay.parallel import parallel_map
from loadbay.sources.exports import Export

MIGRATED_TABLES = (
    "store_sales",
    "case_reports",
    "staged_scores",
    "dim_country",
    "entries",
    "geo_warnings",
)
REPORT_COLUMNS = (
    "report_id",
    "date_rep",
    "cases",
    "deaths",
    "countries_and_territories",
    "load_date",
)
DELIVERY = (
    "CASE WHEN year(load_date) < 2022 THEN 'base' "
    "WHEN year(load_date) = 2022 AND month(load_date) < 7 THEN 'first_half' ELSE 'rest' END"
)


def database_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all tables to a target database that has an outdated table, and return the copies' control totals."""
    source_db = create_temp_database(spark)
    target_db = create_temp_database(spark)
    parallel_map(
        spark,
        lambda name: create_table_from_dataframe(
            read_source(spark, data_dir, name), name, source_db
        ),
        MIGRATED_TABLES,
    )
    create_table_from_dataframe(
        read_source(spark, data_dir, "entries").select("entry_id", "entry_word"),
        "entries",
        target_db,
    )
    control_totals = copy_database(source_db, target_db)
    require_no_staging(*target_db.tables())
    return control_totals


def table_restore_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a duplicate load by restoring the table from a backup and replaying later deliveries."""
    reports = read_source(spark, data_dir, "case_reports").select(
        *REPORT_COLUMNS, F.expr(DELIVERY).alias("delivery")
    )
    base_df, first_half_df, remaining_df = (
        reports.filter(F.col("delivery") == name)
        for name in ("base", "first_half", "rest")
    )
    table = create_temp_database(spark).create_table("reports", reports.schema)
    backup = Export(spark, new_temp_path(spark, "saved"))

    publish_deliveries({"base": base_df}, table)
    backup.replace(table.read(), "parquet")
    publish_deliveries({"first_half": first_half_df, "stray": first_half_df}, table)

    backup.restore(table)
    publish_deliveries({"first_half": first_half_df, "rest": remaining_df}, table)
    publish_deliveries({"first_half": first_half_df}, table)
    require_no_staging(table)
    table.vacuum()
    return table.read()


REPORTS_BY_DELIVERY_SQL = (
    f"SELECT {', '.join(REPORT_COLUMNS)}, {DELIVERY} AS delivery FROM case_reports"
)
