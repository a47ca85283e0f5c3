"""Compare every job that has a reference SQL query against DuckDB, on sample and edge-case data."""

import pytest

from loadbay.jobs import (
    census,
    column_types,
    feed,
    modelling,
    planned_loads,
    reads,
    recovery,
    reporting,
    sales,
    save_modes,
    sharding,
    table_rules,
)
from loadbay.jobs.workspace import ADDRESS_SETTING
from loadbay.parallel import parallel_map
from tests import odd_tables
from tests.helpers import DERBY_URL_TEMPLATE, assert_matches_sql, settings

SQL_BY_JOB = {
    census.census_csv_load: census.CENSUS_RECORDS_TWICE_SQL,
    census.census_generated_column_load: census.CENSUS_WITH_NET_GAIN_SQL,
    census.census_lenient_load: census.CENSUS_WITHOUT_AGE_SQL,
    census.census_untyped_load: census.CENSUS_RAW_FIELDS_SQL,
    census.csv_schema_inference: census.CENSUS_COLUMN_TYPES_SQL,
    census.census_quarantine_load: census.CENSUS_LINE_VALIDATION_SQL,
    census.csv_inferred_load: census.CENSUS_VALUES_BY_TYPE_SQL,
    column_types.create_with_column_types: column_types.ROWS_WITH_TYPE_OVERRIDES_SQL,
    column_types.lenient_type_conversion_load: column_types.WIDENED_VALUES_SQL,
    column_types.all_types_round_trip: column_types.PRIMITIVE_VALUES_SQL,
    column_types.large_text_load: column_types.BODY_METRICS_SQL,
    feed.posts_land_as_json: feed.LANDED_RECORDS_SQL,
    feed.posts_stream_to_shards: feed.ENGLISH_POSTS_SQL,
    feed.posts_stream_exactly_once: feed.ENGLISH_POSTS_BY_LINE_SQL,
    feed.posts_stream_dead_letters: feed.LINE_ROUTES_SQL,
    feed.posts_stream_author_upsert: feed.LATEST_BY_AUTHOR_SQL,
    feed.posts_stream_hourly_counts: feed.POSTS_PER_HOUR_SQL,
    modelling.country_index: modelling.COUNTRY_INDEX_SQL,
    modelling.report_feature_rows: modelling.FEATURE_ROWS_SQL,
    planned_loads.load_schema_check_report: planned_loads.SCHEMA_FINDINGS_SQL,
    planned_loads.load_column_mapping: planned_loads.COLUMN_MAPPINGS_SQL,
    planned_loads.load_write_plan: planned_loads.WRITE_PLANS_SQL,
    planned_loads.load_option_validation: planned_loads.RESOLVED_OPTIONS_SQL,
    planned_loads.table_name_resolution: planned_loads.RESOLVED_NAMES_SQL,
    planned_loads.create_table_column_types: planned_loads.NEW_TABLE_COLUMNS_SQL,
    planned_loads.catalog_read_schemas: planned_loads.READ_SCHEMAS_SQL,
    planned_loads.frame_schema_drift: planned_loads.SCHEMA_CHANGES_SQL,
    planned_loads.load_readiness_report: planned_loads.LOAD_VALIDATION_SQL,
    planned_loads.create_table_statements: planned_loads.CREATE_STATEMENTS_SQL,
    reads.parallel_range_read: reads.SALES_BY_RANGE_SQL,
    reads.pushed_query_read: reads.QUERIED_ENTRIES_SQL,
    reads.filtered_column_read: reads.FILTERED_SALES_SQL,
    reads.custom_schema_read: reads.RETYPED_VALUES_SQL,
    reads.pushed_top_n_join: reads.TOP_ENTRY_PAIRS_SQL,
    reads.literal_text_filter: reads.FILTERED_REMARKS_SQL,
    reads.table_top_n_read: reads.LEAST_PROFITABLE_SALES_SQL,
    reads.table_export_to_files: reads.REPORTS_PER_FORMAT_SQL,
    reads.incremental_table_extract: reads.REPORTS_BY_RUN_SQL,
    recovery.table_restore_and_replay: recovery.REPORTS_BY_DELIVERY_SQL,
    reporting.scores_publish_fact: reporting.SCORE_FACTS_SQL,
    reporting.union_sources_load: reporting.HISTORY_SQL,
    reporting.case_reports_upsert: reporting.CURRENT_REPORTS_SQL,
    reporting.dimension_new_members: reporting.COMPLETED_DIMENSION_SQL,
    reporting.scores_stream_to_fact: reporting.SCORE_FACTS_SQL,
    reporting.prediction_error_report: reporting.PREDICTION_ERRORS_SQL,
    sales.store_sales_bulk_overwrite: sales.ALL_SALES_SQL,
    sales.store_sales_overwrite_no_duplicates: sales.ALL_SALES_SQL,
    sales.load_restart_after_stop: sales.SALES_BY_DELIVERY_SQL,
    sales.sales_period_reload: sales.SALES_WITH_CLEAN_2023_SQL,
    sales.customer_summary_publish: sales.CUSTOMER_SUMMARY_SQL,
    save_modes.configured_load_entry_point: save_modes.CONFIGURED_CALL_OUTCOMES_SQL,
    save_modes.save_mode_outcomes: save_modes.SAVE_MODE_OUTCOMES_SQL,
    save_modes.overwrite_recreate: save_modes.REPORT_COUNTS_SQL,
    save_modes.overwrite_truncate: save_modes.ENTRIES_OF_OTHER_YEARS_SQL,
    save_modes.empty_delivery_load: save_modes.TABLES_AFTER_EMPTY_DELIVERY_SQL,
    save_modes.multipart_name_loads: save_modes.LEDGER_TOTALS_SQL,
    sharding.reordered_columns_load: sharding.WARNINGS_TWICE_PER_TARGET_SQL,
    sharding.round_robin_placement: sharding.SALES_BY_NODE_SQL,
    sharding.replicated_load: sharding.WARNINGS_TWICE_ON_EACH_NODE_SQL,
    sharding.sharded_table_read: sharding.LOGICAL_TABLES_SQL,
    sharding.replica_drift_audit: sharding.REPLICA_DRIFT_SQL,
    sharding.sharded_load_reconcile: sharding.LOAD_DIFFERENCES_SQL,
    sharding.retry_duplicates_cleanup: sharding.DISTINCT_ROWS_ON_LOWEST_NODE_SQL,
    sharding.sharded_star_join_report: sharding.MONTHS_BY_CONTINENT_SQL,
    sharding.replica_checksum_audit: sharding.DIFFERING_BLOCKS_SQL,
    sharding.sharded_load_resume: sharding.ALL_WARNINGS_SQL,
    sharding.sharded_recorded_nodes_load: sharding.WARNINGS_BY_CALLER_SQL,
    table_rules.existing_bounded_text_append: table_rules.SHORT_ENTRIES_SQL,
    table_rules.concurrent_loads: table_rules.ENTRIES_BY_TARGET_SQL,
    table_rules.null_defaults_load: table_rules.WARNINGS_WITH_AND_WITHOUT_DEFAULTS_SQL,
    table_rules.constraint_checked_load: table_rules.CONSTRAINT_OUTCOMES_SQL,
    table_rules.not_null_target_load: table_rules.REPORTS_BY_COMPLETENESS_SQL,
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def assert_job_matches_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@parametrize_jobs(*SQL_BY_JOB)
def test_matches_sql_on_folder_target(spark, sample_dir, odd_dir, job):
    parallel_map(
        spark,
        lambda data_dir: assert_job_matches_sql(spark, job, data_dir),
        (sample_dir, odd_dir),
    )


@parametrize_jobs(
    census.census_lenient_load,
    column_types.all_types_round_trip,
    feed.posts_stream_author_upsert,
    reads.incremental_table_extract,
    reads.literal_text_filter,
    reads.parallel_range_read,
    reads.pushed_top_n_join,
    recovery.table_restore_and_replay,
    reporting.scores_publish_fact,
    sales.load_restart_after_stop,
    sales.sales_period_reload,
    sales.store_sales_overwrite_no_duplicates,
    save_modes.configured_load_entry_point,
    save_modes.multipart_name_loads,
    sharding.round_robin_placement,
)
def test_matches_sql_on_jdbc_target(spark, sample_dir, job):
    with settings(spark, {ADDRESS_SETTING: DERBY_URL_TEMPLATE}):
        assert_job_matches_sql(spark, job, sample_dir)


@parametrize_jobs(
    census.census_quarantine_load,
    column_types.all_types_round_trip,
    column_types.lenient_type_conversion_load,
    feed.posts_stream_exactly_once,
    reads.custom_schema_read,
    reads.table_export_to_files,
    reporting.scores_publish_fact,
)
def test_matches_sql_in_non_utc_time_zone_with_ansi_disabled(spark, odd_dir, job):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_job_matches_sql(spark, job, odd_dir)


@parametrize_jobs(
    census.csv_schema_inference,
    feed.posts_land_as_json,
    modelling.report_feature_rows,
    planned_loads.frame_schema_drift,
    reporting.dimension_new_members,
    reporting.prediction_error_report,
    sales.sales_period_reload,
    sharding.sharded_table_read,
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    for name in odd_tables.SCHEMAS:
        odd_tables.write_table(tmp_path, name, [])
    assert_job_matches_sql(spark, job, str(tmp_path))
