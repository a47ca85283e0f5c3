"""Gradient-boosted regression trees that predict a report's deaths from its date, cases and country."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product
from math import ceil
from statistics import fmean

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import LoadbayError
from loadbay.parallel import parallel_map
from loadbay.scoring.ensemble import to_spark_model
from loadbay.scoring.features import (
    COUNTRY_INDEX,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    MAX_CATEGORIES,
    with_country_index,
)
from loadbay.scoring.split import SEED, TRAINING_FRACTION, with_random_draw
from loadbay.scoring.validation import (
    EXAMPLES_PER_BATCH,
    STEP_SIZE,
    Trial,
    compute_bin_edges,
    fit_boosted_trees,
    errors_on_unseen,
)
from loadbay.shared import Folder, pin

TREES = 10
FOLDS = 3

# Below this size, task startup overhead outweighs the work the task does in a pass.
MIN_EXAMPLES_PER_TASK = 100_000

# Columns hashed to assign a report to the training or holdout set. The label (deaths) is excluded.
SPLIT_HASH_COLUMNS = ("report_id", "load_date", "cases")


@dataclass(frozen=True, order=True)
class Hyperparameters:
    max_depth: int = 10
    max_bins: int = MAX_CATEGORIES


PARAM_GRID = tuple(
    Hyperparameters(depth, bins) for depth in (10, 15) for bins in (210, 250)
)


def with_holdout_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `held_out`, true for a random 30% of the rows, and a random `fold` for cross-validation."""
    draw = F.col("draw")
    fold = F.floor(draw / TRAINING_FRACTION * FOLDS).cast("int") % FOLDS
    return (
        with_random_draw(df, SPLIT_HASH_COLUMNS, seed)
        .withColumns({"held_out": draw >= TRAINING_FRACTION, "fold": fold})
        .drop("draw")
    )


@dataclass(frozen=True)
class CountryEncoder:
    """Encodes the country index as categorical digits that each fit the bin limit, so any cardinality is collision-free.

    Unknown countries are assigned the index after the last known one.
    """

    countries: int
    base: int

    def digits(self) -> list[tuple[int, int]]:
        """Return the place value and cardinality of each digit."""
        digits, place_value = [], 1
        while self.base > 1 and place_value <= self.countries:
            digits.append(
                (place_value, min(self.base, self.countries // place_value + 1))
            )
            place_value *= self.base
        return digits

    def with_features(self, indexed_df: DataFrame) -> DataFrame:
        index = F.coalesce(COUNTRY_INDEX, F.lit(self.countries))
        digit_cols = {}
        for place_value, cardinality in self.digits():
            name = f"_country_{place_value}"
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
            digit_cols[name] = (
                (F.floor(index / place_value) % self.base)
                .cast("double")
                .alias(name, metadata=nominal_metadata)
            )
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *digit_cols], outputCol="features"
        )
        return assembler.transform(indexed_df.select("*", *digit_cols.values()))


@dataclass(frozen=True)
class DeathsModel:
    """A fitted tree ensemble and the country index mapping it was trained with."""

    trees: GBTRegressionModel
    countries: DataFrame
    coding: CountryEncoder

    def score(self, reports: DataFrame) -> DataFrame:
        """Add the country index and `prediction`, truncated toward zero, to valid reports."""
        predictions_df = self.predict(with_country_index(reports, self.countries))
        clamped_prediction = F.greatest(
            F.least("prediction", F.lit(2**31 - 1)), F.lit(-(2**31))
        )
        return predictions_df.select(
            *reports.columns,
            COUNTRY_INDEX,
            clamped_prediction.try_cast("int").alias("prediction"),
        )

    def predict(self, indexed_df: DataFrame) -> DataFrame:
        """Add `features` and the unrounded `prediction` to rows that already have a country index."""
        return self.trees.transform(self.coding.with_features(indexed_df))

    def errors_by_round(self, reports: DataFrame, baseline: float) -> DataFrame:
        """Compute the ensemble's `train_rmse` and `held_out_mae` after each boosting round (`round_no`) in one pass.

        `reports` must have a `held_out` column. `baseline_mae` is the holdout error of always predicting `baseline`.
        """
        df = self.coding.with_features(
            with_country_index(reports.dropna(subset=[LABEL]), self.countries)
        )
        held_out = F.col("held_out")
        residual = F.col(LABEL).cast("double")
        round_metrics = []
        baseline_mae = F.avg(F.when(held_out, F.abs(residual - baseline))).alias(
            "baseline_mae"
        )
        for round_no, (tree, weight) in enumerate(
            zip(self.trees.trees, self.trees.treeWeights), 1
        ):
            df = tree.setPredictionCol(f"_tree{round_no}").transform(df)
            residual -= F.col(f"_tree{round_no}") * weight
            train_rmse = F.sqrt(F.avg(F.when(~held_out, residual * residual))).alias(
                "train_rmse"
            )
            held_out_mae = F.avg(F.when(held_out, F.abs(residual))).alias(
                "held_out_mae"
            )
            round_metrics.append(
                F.struct(F.lit(round_no).alias("round_no"), train_rmse, held_out_mae)
            )
        return df.agg(F.array(*round_metrics).alias("errors"), baseline_mae).select(
            F.inline("errors"), "baseline_mae"
        )

    def save(self, path: str) -> None:
        """Save the model to a new folder. `coding.json` is written last and serves as the success marker."""
        folder = Folder(self.countries.sparkSession, path)
        self.trees.save((folder / "trees").path)
        self.countries.write.parquet((folder / "countries").path)
        folder.create_once("coding.json", json.dumps(asdict(self.coding)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeathsModel:
        folder = Folder(spark, path)
        encoder = CountryEncoder(**json.loads(folder.read_text("coding.json")))
        countries = spark.read.parquet((folder / "countries").path)
        return cls(GBTRegressionModel.load((folder / "trees").path), countries, encoder)


class TrainingSet:
    """Valid reports with known deaths, deduplicated into examples with a `weight`.

    Under squared loss, a weighted example is equivalent to its duplicates. Reports have low
    cardinality, so each of the many training passes scans far fewer rows than there are reports.
    """

    def __init__(self, reports: DataFrame, countries: DataFrame):
        self.countries = countries
        self._country_count = countries.count()
        labelled_df = with_country_index(reports.dropna(subset=[LABEL]), countries)
        if "fold" not in labelled_df.columns:
            labelled_df = labelled_df.withColumn("fold", F.lit(0))
        weighted_df = labelled_df.groupBy(*FEATURES, LABEL, "fold").agg(
            F.count("*").alias("weight")
        )
        # Bin edges are computed from a sample, so a reproducible fit requires a deterministic row order.
        self.examples = pin(weighted_df.sortWithinPartitions(*weighted_df.columns))
        self._folds = (
            self.examples.groupBy("fold")
            .agg(
                F.count("*").alias("examples"),
                F.sum("weight").alias("reports"),
                F.sum(F.col(LABEL).cast("double") * F.col("weight")).alias("deaths"),
            )
            .collect()
        )
        if not self._folds:
            raise LoadbayError(
                "there is no usable report with known deaths to learn from"
            )
        self.mean = sum(stats.deaths for stats in self._folds) / sum(
            stats.reports for stats in self._folds
        )

    def fit(
        self, params: Hyperparameters = PARAM_GRID[0], without_fold: int = -1
    ) -> DeathsModel:
        encoder = self._coding(params, without_fold)
        estimator = GBTRegressor(**_build_gbt_params(params))
        train_df = encoder.with_features(
            self.examples.filter(F.col("fold") != without_fold)
        )
        return DeathsModel(estimator.fit(train_df), self.countries, encoder)

    def tune(self, param_grid: Sequence[Hyperparameters] = PARAM_GRID) -> TuningResult:
        """Cross-validate the parameter grid and refit the best candidate on all examples.

        Each tree needs several passes over the examples, so all candidates and folds are trained in shared passes.
        """
        folds = sorted(stats.fold for stats in self._folds)
        if len(folds) < 2:
            raise LoadbayError(
                "there are too few reports with known deaths for cross validation"
            )
        param_fold_pairs = list(product(param_grid, folds))
        trials = parallel_map(
            self.examples.sparkSession,
            lambda pair: self._trial(*pair),
            param_fold_pairs,
        )
        mae_by_trial = dict(
            zip(
                param_fold_pairs,
                errors_on_unseen(self._spread_examples(), trials, TREES),
            )
        )
        mae_by_params = {
            params: fmean(mae_by_trial[params, fold] for fold in folds)
            for params in param_grid
        }
        best_params = min(
            param_grid, key=lambda params: (mae_by_params[params], params)
        )
        return TuningResult(mae_by_params, best_params, self.refit(best_params))

    def refit(self, params: Hyperparameters) -> DeathsModel:
        """Fit on all examples with the cross-validation trainer. Unlike `fit`, this does not need a pass per tree level."""
        trial = self._trial(params)
        trees = fit_boosted_trees(self._spread_examples(), trial, TREES)
        model = to_spark_model(
            self.examples.sparkSession, trial, trees, _build_gbt_params(params)
        )
        return DeathsModel(model, self.countries, self._coding(params, trial.fold))

    def error_of_mean(self) -> float:
        """Return the mean absolute error of always predicting the mean, the baseline any useful model must beat."""
        return _weighted_mae(self.examples, F.lit(self.mean))

    def _trial(self, params: Hyperparameters, without_fold: int = -1) -> Trial:
        train_df = self.examples.filter(F.col("fold") != without_fold)
        edges = compute_bin_edges(train_df, self._count(without_fold), params.max_bins)
        return Trial(
            without_fold,
            params.max_depth,
            edges,
            self._coding(params, without_fold).digits(),
        )

    def _spread_examples(self) -> DataFrame:
        """Repartition the examples, whose files are too small to use all cores. Sort by cases for tree node locality."""
        indexed_df = self.examples.fillna(self._country_count, COUNTRY_INDEX)
        num_cores = indexed_df.sparkSession.sparkContext.defaultParallelism
        num_waves = ceil(self._count() / (num_cores * EXAMPLES_PER_BATCH))
        num_partitions = min(
            num_cores * num_waves, self._count() // MIN_EXAMPLES_PER_TASK
        )
        if num_partitions < 2:
            return indexed_df
        # Co-locate examples that may share all bins so they can be merged. A key spans only 256 values of cases and deaths.
        partition_keys = [
            F.shiftright(name, 8) if name in ("cases", LABEL) else name
            for name in (*FEATURES, LABEL)
        ]
        return indexed_df.repartition(
            num_partitions, *partition_keys
        ).sortWithinPartitions("cases", *indexed_df.columns)

    def _count(self, without_fold: int = -1) -> int:
        return sum(
            stats.examples for stats in self._folds if stats.fold != without_fold
        )

    def _coding(self, params: Hyperparameters, without_fold: int) -> CountryEncoder:
        # Spark requires that the number of categories not exceed the number of examples.
        return CountryEncoder(
            self._country_count,
            min(MAX_CATEGORIES, params.max_bins, self._count(without_fold)),
        )


@dataclass(frozen=True)
class TuningResult:
    """The result of tuning. `errors` maps each candidate to its mean absolute error on the validation folds."""

    errors: dict[Hyperparameters, float]
    best: Hyperparameters
    model: DeathsModel


def _build_gbt_params(params: Hyperparameters) -> dict[str, object]:
    return {
        "labelCol": LABEL,
        "weightCol": "weight",
        "maxIter": TREES,
        "stepSize": STEP_SIZE,
        "maxDepth": params.max_depth,
        "maxBins": params.max_bins,
        "seed": SEED,
    }


def _weighted_mae(examples: DataFrame, prediction: Column) -> float:
    return examples.agg(
        F.sum(F.abs(prediction - F.col(LABEL)) * F.col("weight")) / F.sum("weight")
    ).first()[0]
