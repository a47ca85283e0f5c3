"""Feature engineering, tuning and scoring jobs for the daily deaths model on `case_reports`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe
from loadbay.jobs.workspace import (
    create_temp_database,
    new_temp_path,
    read_source,
    read_source_stream,
    create_table_from_dataframe,
)
from loadbay.operators.load import load
from loadbay.scoring import features
from loadbay.scoring.model import DeathsModel, TrainingSet, with_holdout_split
from loadbay.streaming.sinks import MicroBatch, run_available_now

FEATURE_NAMES = ("f_day", "f_month", "f_year", "f_cases", "f_country")
SCORE_COLUMNS = (
    "rep_day int, rep_month int, rep_year int, cases int, deaths int, prediction int"
)
BEFORE_TRAINING_CUTOFF = "coalesce(load_date < TIMESTAMP_NTZ'2022-07-01', false)"


def country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the country names by frequency for use as a model feature."""
    return features.build_country_index(read_source(spark, data_dir, "case_reports"))


COUNTRY_INDEX_SQL = """
    SELECT countries_and_territories AS country_name, count(*) AS row_count,
        (row_number() OVER (ORDER BY count(*) DESC, countries_and_territories) - 1)::INTEGER AS country_ml_index
    FROM case_reports WHERE countries_and_territories IS NOT NULL GROUP BY countries_and_territories"""


def report_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the complete reports as numeric features, and save the category encodings to a table."""
    reports = read_source(spark, data_dir, "case_reports")
    indexed_df = features.with_country_index(
        features.select_complete_reports(reports), features.build_country_index(reports)
    )
    encoded_df, category_codes = features.with_encoded_features(indexed_df)
    create_table_from_dataframe(category_codes, "feature_codes")
    feature_columns = (
        F.col("coded")[index].alias(name) for index, name in enumerate(FEATURE_NAMES)
    )
    return encoded_df.select("report_id", "deaths", *feature_columns)


_ENCODED_FEATURES_SQL = ", ".join(
    f"if(count(DISTINCT {input_col}) OVER () <= 210, dense_rank() OVER (ORDER BY {input_col} <> 0, {input_col}) - 1, {input_col})"
    f"::DOUBLE AS {output_col}"
    for input_col, output_col in zip(features.FEATURES, FEATURE_NAMES)
)
FEATURE_ROWS_SQL = f"""
    SELECT report_id, deaths, {_ENCODED_FEATURES_SQL}
    FROM case_reports JOIN ({COUNTRY_INDEX_SQL}) ON countries_and_territories = country_name
    WHERE rep_day IS NOT NULL AND rep_month IS NOT NULL AND rep_year IS NOT NULL AND cases IS NOT NULL"""


def reports_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the reports to a reproducible random 70/30 train/test split."""
    reports = read_source(spark, data_dir, "case_reports").select(
        "report_id", "load_date", "cases", "deaths"
    )
    split_name = F.when(F.col("held_out"), "test").otherwise("train")
    return with_holdout_split(reports).select(
        *reports.columns, split_name.alias("split_name")
    )


def deaths_model_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and bin count by cross-validation, and report each candidate's MAE."""
    _, training_set = _split_reports(spark, data_dir)
    tuning = training_set.tune()
    baseline_mae = training_set.error_of_mean()
    rows = [
        (params.max_depth, params.max_bins, mae, baseline_mae, params == tuning.best)
        for params, mae in tuning.errors.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "max_depth int, max_bins int, cv_mae double, baseline_mae double, is_best boolean",
    )


def deaths_boosting_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training and holdout error per boosting round, to show whether more trees would help."""
    complete_reports, training_set = _split_reports(spark, data_dir)
    return training_set.fit().errors_by_round(
        complete_reports, baseline=training_set.mean
    )


def deaths_score_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit the model on the training set, score all complete reports, and append them to a staging table."""
    complete_reports, training_set = _split_reports(spark, data_dir)
    schema = f"report_id bigint, country_name string, country_ml_index int, {SCORE_COLUMNS}, held_out boolean"
    staging = create_temp_database(spark).create_table("staged_scores", schema)
    load(
        training_set.tune().model.score(complete_reports.drop("load_date", "fold")),
        staging,
        "append",
    )
    return staging.read()


def reports_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the reports loaded before July 2022, then use it to score the rest as a stream."""
    reports = read_source(spark, data_dir, "case_reports")
    model_path = new_temp_path(spark, "model")
    history_df = reports.filter(BEFORE_TRAINING_CUTOFF)
    TrainingSet(
        features.select_complete_reports(history_df),
        features.build_country_index(history_df),
    ).fit().save(model_path)

    model = DeathsModel.load(spark, model_path)
    schema = f"report_id bigint, country_name string, {SCORE_COLUMNS}"
    staging = create_temp_database(spark).create_table("staged_scores", schema)

    def score_and_append(batch: MicroBatch) -> None:
        load(
            model.score(batch.rows).drop("load_date", features.COUNTRY_INDEX),
            staging,
            "append",
            **batch.once,
        )

    report_stream = read_source_stream(spark, data_dir, "case_reports").filter(
        f"NOT {BEFORE_TRAINING_CUTOFF}"
    )
    run_available_now(
        features.select_complete_reports(report_stream),
        score_and_append,
        new_temp_path(spark, "progress"),
    )
    return staging.read()


def _split_reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TrainingSet]:
    reports = read_source(spark, data_dir, "case_reports")
    complete_reports = with_holdout_split(features.select_complete_reports(reports))
    return complete_reports, TrainingSet(
        complete_reports.filter("NOT held_out"), features.build_country_index(reports)
    )
