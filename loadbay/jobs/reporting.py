"""Jobs that load and maintain the reporting data mart from `case_reports`, `staged_scores` and `dim_country`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.workspace import (
    drain_with_restart,
    create_temp_database,
    require_no_staging,
    read_source,
    read_source_stream,
    create_table_from_dataframe,
)
from loadbay.operators.load import StagedLoad, load
from loadbay.operators.merge import (
    append_new_dimension_members,
    build_key_slice_expr,
    get_latest_versions,
    upsert_latest,
)
from loadbay.parallel import parallel_map
from loadbay.scoring.mart import DataMart, build_fact_rows, compute_prediction_errors
from loadbay.streaming.sinks import MicroBatch

HISTORY_SCHEMA = (
    "origin string not null, country_name string, rep_year int, rep_month int, rep_day int, "
    "cases int, deaths int, prediction int"
)
LOADED_BEFORE_2022 = "coalesce(load_date < TIMESTAMP_NTZ'2022-01-01', false)"


def scores_publish_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged scores with the country dimension, derive their date, and append them to the fact table."""
    mart = _create_populated_mart(spark, data_dir, "staged_scores", "dim_country")
    mart.publish()
    return mart.facts.read()


SCORE_FACTS_SQL = """
    SELECT country_name, rep_day, rep_month, rep_year, cases, deaths, prediction AS predicted_deaths,
        country_code, continent, dim_country.population,
        if(rep_year BETWEEN 1 AND 9999, try(make_date(rep_year, rep_month, rep_day)), NULL)::TIMESTAMP AS date_recorded
    FROM staged_scores LEFT JOIN dim_country USING (country_name)"""


def scores_stream_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scores into the fact table exactly once, joining each micro-batch with the current dimension."""
    mart = _create_populated_mart(spark, data_dir, "dim_country")

    def write_batch(batch: MicroBatch) -> None:
        load(
            build_fact_rows(batch.rows, mart.countries.read()),
            mart.facts,
            "append",
            **batch.once,
        )

    drain_with_restart(
        read_source_stream(spark, data_dir, "staged_scores"), write_batch
    )
    return mart.facts.read()


def datamart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from the case reports. The first run stops after staging, and the second resumes it."""
    mart = _create_populated_mart(spark, data_dir, "staged_scores", "dim_country")
    reports_df = read_source(spark, data_dir, "case_reports")
    mart.refresh(reports_df, "full refresh", publish=False)
    mart.refresh(reports_df, "full refresh")
    return mart.facts.read()


def prediction_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error and bias of the staged predictions, per country and overall."""
    return compute_prediction_errors(
        _create_populated_mart(spark, data_dir, "staged_scores").staging.read()
    )


PREDICTION_ERRORS_SQL = """
    SELECT grouping(country_name) = 1 AS is_total, country_name, count(*) AS row_count,
        avg(abs(prediction::BIGINT - deaths)) AS mae, avg(prediction::BIGINT - deaths) AS bias
    FROM staged_scores WHERE deaths IS NOT NULL AND prediction IS NOT NULL GROUP BY ROLLUP (country_name)"""


def dimension_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reported countries that are missing from the dimension, so that every fact row has a match."""
    countries_df = read_source(spark, data_dir, "dim_country")
    dimension = create_table_from_dataframe(countries_df, "dim_country")
    reported_countries_df = (
        read_source(spark, data_dir, "case_reports")
        .groupBy(F.col("countries_and_territories").alias("country_name"))
        .agg(F.min("continent_exp").alias("continent"))
        .dropna(subset=["country_name"])
    )
    first_new_key = append_new_dimension_members(
        reported_countries_df, dimension, "country_name", "dim_country_pk"
    )
    is_new = F.col("dim_country_pk") >= first_new_key
    return dimension.read().select(
        "dim_country_pk", "country_name", "continent", is_new.alias("is_new")
    )


COMPLETED_DIMENSION_SQL = """
    SELECT dim_country_pk, country_name, continent, false AS is_new FROM dim_country
    UNION ALL
    SELECT (SELECT coalesce(max(dim_country_pk), 0) FROM dim_country)
            + row_number() OVER (ORDER BY countries_and_territories),
        countries_and_territories, min(continent_exp), true
    FROM case_reports ANTI JOIN dim_country ON countries_and_territories = country_name
    WHERE countries_and_territories IS NOT NULL GROUP BY countries_and_territories"""


def case_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports and revisions loaded since 2022 into a table holding the latest version of each report."""
    version_columns = "load_date", "cases", "deaths"
    reports_df = read_source(spark, data_dir, "case_reports").select(
        "report_id", *version_columns
    )
    initial_df = get_latest_versions(
        reports_df.filter(LOADED_BEFORE_2022), "report_id", version_columns
    )
    table = create_table_from_dataframe(
        initial_df.withColumn("change_kind", F.lit("kept")),
        "reports",
        slice_by=build_key_slice_expr("report_id"),
    )
    upsert_latest(
        reports_df.filter(f"NOT {LOADED_BEFORE_2022}"),
        table,
        "report_id",
        version_columns,
        "change_kind",
    )
    require_no_staging(table)
    return table.read()


CURRENT_REPORTS_SQL = """
    SELECT report_id, load_date, cases, deaths,
        CASE WHEN load_date < '2022-01-01' THEN 'kept'
            WHEN min(load_date) OVER (PARTITION BY report_id) < '2022-01-01' THEN 'updated'
            ELSE 'inserted' END AS change_kind
    FROM case_reports
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_id ORDER BY load_date DESC NULLS LAST, cases DESC NULLS LAST, deaths DESC NULLS LAST)"""


def union_sources_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align reports and scores to the history table's schema by column name, and publish both atomically."""
    history_table = create_temp_database(spark).create_table("history", HISTORY_SCHEMA)
    target_schema = history_table.existing_definition().schema
    reports_df = read_source(spark, data_dir, "case_reports").withColumnRenamed(
        "countries_and_territories", "country_name"
    )
    source_dfs = {
        "reports": reports_df,
        "scores": read_source(spark, data_dir, "staged_scores"),
    }
    aligned_dfs = {
        origin: df.withColumn("origin", F.lit(origin)).to(target_schema)
        for origin, df in source_dfs.items()
    }
    with StagedLoad(aligned_dfs["reports"], history_table, "append") as staged_load:
        parallel_map(
            spark,
            lambda origin: staged_load.add(origin, aligned_dfs[origin]),
            aligned_dfs,
        )
        staged_load.publish()
    require_no_staging(history_table)
    return history_table.read()


HISTORY_SQL = """
    SELECT 'reports' AS origin, countries_and_territories AS country_name, rep_year::INTEGER AS rep_year,
        rep_month::INTEGER AS rep_month, rep_day::INTEGER AS rep_day, cases, deaths, NULL::INTEGER AS prediction
    FROM case_reports
    UNION ALL
    SELECT 'scores', country_name, rep_year, rep_month, rep_day, cases, deaths, prediction FROM staged_scores"""


def _create_populated_mart(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataMart:
    database = create_temp_database(spark)
    parallel_map(
        spark,
        lambda name: create_table_from_dataframe(
            read_source(spark, data_dir, name), name, database
        ),
        table_names,
    )
    return DataMart(database).create_missing_tables()
