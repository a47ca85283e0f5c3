"""The reporting mart: scores are staged, joined with the country dimension and published to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import CountMismatch
from loadbay.functions.joins import lookup_join
from loadbay.functions.times import start_of_day
from loadbay.operators.load import LoadResult, load
from loadbay.plans.options import NO_DUPLICATES
from loadbay.scoring.features import (
    COUNTRY,
    NUMERIC_FEATURES,
    build_country_index,
    select_complete_reports,
)
from loadbay.scoring.model import TrainingSet, with_holdout_split
from loadbay.targets.base import Database

STAGING_SCHEMA = (
    "deaths int, prediction int, cases int, rep_day int, rep_month int, rep_year int, "
    "country_ml_index int, country_name string, population bigint"
)
FACT_SCHEMA = (
    "country_name string, rep_day int, rep_month int, rep_year int, cases int, deaths int, predicted_deaths int, "
    "country_code string, continent string, population bigint, date_recorded timestamp_ntz"
)
COUNTRY_ATTRIBUTES = ("country_code", "continent", "population")


class DataMart:
    """Manages the `staged_scores`, `dim_country` and `fact_scores` tables in a database."""

    def __init__(self, database: Database):
        self.database = database
        self.staging = database.table("staged_scores")
        self.countries = database.table("dim_country")
        self.facts = database.table("fact_scores")

    def create_missing_tables(self) -> DataMart:
        """Create the staging and fact tables if they do not exist. The dimension table is loaded by its owner."""
        for table, schema in (
            (self.staging, STAGING_SCHEMA),
            (self.facts, FACT_SCHEMA),
        ):
            if not table.exists():
                self.database.create_table(str(table.name), schema)
        return self

    def refresh(
        self, reports: DataFrame, refresh_id: str, publish: bool = True
    ) -> None:
        """Run a full refresh: truncate the staging and fact tables, train, stage scores and optionally publish.

        The refresh is idempotent. Both tables commit `refresh_id` together with their rows, so
        retrying an interrupted refresh with the same ID runs only the remaining steps.
        """
        idempotent_options = {"reliabilityLevel": NO_DUPLICATES, "loadId": refresh_id}
        if not self.staging.has_published(refresh_id):
            self.clear()
            self.stage_scores(reports, **idempotent_options)
        if publish:
            self.publish(**idempotent_options)

    def clear(self) -> None:
        for table in (self.facts, self.staging):
            table.truncate()
            if table.count():
                raise CountMismatch(
                    f"{table.name} has rows although it was just emptied"
                )

    def stage_scores(self, reports: DataFrame, **options) -> LoadResult:
        """Fit a model on a random 70% of the complete reports, then score all of them and append to staging."""
        complete_df = select_complete_reports(reports)
        model = TrainingSet(
            with_holdout_split(complete_df).filter("NOT held_out"),
            build_country_index(reports),
        ).fit()
        scores = model.score(complete_df).drop("report_id", "load_date")
        return load(
            scores.withColumn("population", F.lit(None).cast("bigint")),
            self.staging,
            "append",
            **options,
        )

    def publish(self, **options) -> LoadResult:
        """Append the staged scores to the fact table, reading from a replica to reduce load on the primary."""
        replica = DataMart(self.database.replica())
        return load(
            build_fact_rows(replica.staging.read(), replica.countries.read()),
            self.facts,
            "append",
            **options,
        )


def build_fact_rows(scores: DataFrame, countries: DataFrame) -> DataFrame:
    """Build `FACT_SCHEMA` rows by left joining scores to the country dimension on country name.

    Each score produces one row per matching dimension row, or a single row if there is no match.
    """
    facts_df = scores.select(
        COUNTRY,
        *NUMERIC_FEATURES,
        "deaths",
        F.col("prediction").alias("predicted_deaths"),
    )
    enriched_df = lookup_join(
        facts_df, countries.select(COUNTRY, *COUNTRY_ATTRIBUTES), COUNTRY
    )
    return enriched_df.withColumn(
        "date_recorded", start_of_day("rep_year", "rep_month", "rep_day")
    )


def compute_prediction_errors(scores: DataFrame) -> DataFrame:
    """Compute prediction `mae` and `bias` per country, plus a grand total row flagged by `is_total`."""
    error = (F.col("prediction").cast("bigint") - F.col("deaths")).cast("decimal(20,0)")
    per_country_df = (
        scores.dropna(subset=["deaths", "prediction"])
        .groupBy(COUNTRY)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error).alias("signed"),
        )
    )
    total_df = per_country_df.agg(
        *(F.sum(name).alias(name) for name in ("rows", "absolute", "signed"))
    )
    combined_df = per_country_df.withColumn("is_total", F.lit(False)).unionByName(
        total_df, allowMissingColumns=True
    )
    return combined_df.select(
        F.isnull("is_total").alias("is_total"),
        COUNTRY,
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        (F.col("absolute").cast("double") / F.col("rows")).alias("mae"),
        (F.col("signed").cast("double") / F.col("rows")).alias("bias"),
    )
