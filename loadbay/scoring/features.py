"""Feature engineering for case reports."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe
from loadbay.functions.joins import lookup_join
from loadbay.functions.ordering import with_row_index

LABEL = "deaths"
COUNTRY = "country_name"
COUNTRY_INDEX = "country_ml_index"
NUMERIC_FEATURES = ("rep_day", "rep_month", "rep_year", "cases")
FEATURES = (*NUMERIC_FEATURES, COUNTRY_INDEX)

# Features with at most this many distinct values are categorical. The limit is high enough to cover all countries.
MAX_CATEGORIES = 210


def select_complete_reports(reports: DataFrame) -> DataFrame:
    """Select the modeling columns, cast features to the staging table's types and drop rows with null features."""
    numeric_cols = [F.col(name).cast("int") for name in NUMERIC_FEATURES]
    country = F.col("countries_and_territories").alias(COUNTRY)
    return reports.select(
        "report_id", "load_date", country, *numeric_cols, LABEL
    ).dropna(subset=[COUNTRY, *NUMERIC_FEATURES])


def build_country_index(reports: DataFrame) -> DataFrame:
    """Return each country with its `row_count` and a zero-based index, assigned by descending count, then name."""
    names_df = reports.select(
        F.col("countries_and_territories").alias(COUNTRY)
    ).dropna()
    counts_df = names_df.groupBy(COUNTRY).agg(F.count("*").alias("row_count"))
    indexed_df = with_row_index(
        counts_df, [F.desc("row_count"), COUNTRY], COUNTRY_INDEX
    )
    return indexed_df.withColumn(COUNTRY_INDEX, F.col(COUNTRY_INDEX).cast("int"))


def with_country_index(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country index column, which is null for countries missing from the lookup table."""
    return lookup_join(df, countries.select(COUNTRY, COUNTRY_INDEX), COUNTRY)


def with_encoded_features(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add `coded`, an array of `FEATURES` with categorical values encoded as zero-based indices.

    Also returns the category mapping, with columns `feature`, `value` and `code`. Each task stops
    collecting a feature's distinct values once their count exceeds `MAX_CATEGORIES`.
    """
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="_raw"
    ).transform(df)
    schema = "feature string, value double, code int"
    if df.isEmpty():
        return df.withColumn(
            "coded", F.lit(None).cast("array<double>")
        ), create_small_dataframe(df.sparkSession, [], schema)
    indexer = VectorIndexer(
        inputCol="_raw", outputCol="_coded", maxCategories=MAX_CATEGORIES
    ).fit(assembled_df)
    category_rows = [
        (FEATURES[i], *pair)
        for i, mapping in indexer.categoryMaps.items()
        for pair in mapping.items()
    ]
    encoded_df = indexer.transform(assembled_df).select(
        *df.columns, vector_to_array(F.col("_coded")).alias("coded")
    )
    return encoded_df, create_small_dataframe(df.sparkSession, category_rows, schema)
