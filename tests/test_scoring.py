"""Tests for the train/test split, daily deaths model and data mart, using synthetic reports with a known pattern."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from loadbay.errors import LoadbayError
from loadbay.functions.frames import create_small_dataframe
from loadbay.jobs import modelling, reporting
from loadbay.jobs.workspace import read_source
from loadbay.parallel import parallel_map
from loadbay.scoring import features, validation
from loadbay.scoring.model import (
    PARAM_GRID,
    Hyperparameters,
    CountryEncoder,
    DeathsModel,
    TrainingSet,
    with_holdout_split,
)
from loadbay.scoring.split import with_random_draw
from tests import odd_tables
from tests.helpers import assert_rows_equal

FATALITY_RATES = {"Avalor": 0.05, "Twice": 0.3, "": 0.15, "Unlisted": 0.0}


def generate_synthetic_reports():
    """Generate reports with a fixed fatality rate per country, including nulls, corrections and duplicates."""
    rng, reports = random.Random(1), []
    for report_id in range(2400):
        country = rng.choice([*FATALITY_RATES, *FATALITY_RATES, None])
        cases = rng.choice((0, 40, 200, 900))
        month = report_id % 2 + 6
        deaths = (
            None
            if report_id % 25 == 0
            else round(cases * FATALITY_RATES.get(country, 0))
        )
        loaded_at = None if report_id % 40 == 0 else datetime(2022, month, 2)
        day = None if report_id % 70 == 0 else 1
        reports.append(
            (
                report_id,
                None,
                day,
                month,
                2022,
                cases,
                deaths,
                country,
                *[None] * 4,
                loaded_at,
            )
        )
    late_fields = (None,) * 4 + (datetime(2023, 1, 1),)
    return [
        *reports,
        *reports[:60],
        (1, None, 31, 2, 2031, -7, -1, "Unseen", *late_fields),
    ]


VALID_REPORTS = [
    report
    for report in generate_synthetic_reports()
    if None not in (*report[2:6], report[7])
]


@pytest.fixture(scope="module")
def reports_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reports")
    odd_tables.write_table(data_dir, "case_reports", generate_synthetic_reports())
    for name in ("staged_scores", "dim_country"):
        odd_tables.write_table(data_dir, name, odd_tables.ROWS[name]())
    return str(data_dir)


def assert_good_predictions(rows, prediction_col, training_mean):
    by_features = defaultdict(set)
    for row in rows:
        by_features[
            row.rep_day, row.rep_month, row.rep_year, row.cases, row.country_name
        ].add(row[prediction_col])
    assert all(
        len(predictions) == 1 and None not in predictions
        for predictions in by_features.values()
    )
    labeled_rows = [row for row in rows if row.deaths is not None]
    mae = fmean(abs(row[prediction_col] - row.deaths) for row in labeled_rows)
    assert mae <= 0.1 * fmean(abs(training_mean - row.deaths) for row in labeled_rows)


def test_split_ratio_holds_when_a_third_of_rows_are_identical(spark, tmp_path):
    reports = [*generate_synthetic_reports(), *[generate_synthetic_reports()[1]] * 1200]
    odd_tables.write_table(tmp_path, "case_reports", reports)
    split_df = modelling.reports_train_test_split(spark, str(tmp_path))
    assert_rows_equal(
        split_df.drop("split_name"),
        [(row[0], row[12], row[5], row[6]) for row in reports],
    )
    train_fraction = split_df.filter("split_name = 'train'").count() / len(reports)
    assert abs(train_fraction - 0.7) <= 0.01 + 2.5 / math.sqrt(len(reports))


def test_random_draw_depends_on_seed_but_not_row_order_or_block_size(spark):
    df = spark.range(300).select(F.least("id", F.lit(100)).alias("id"))
    draws_df = with_random_draw(df, ["id"])
    assert_rows_equal(with_random_draw(df.repartition(7), ["id"], block=16), draws_df)
    assert with_random_draw(df, ["id"], seed=7).intersect(draws_df).isEmpty()


def test_duplicate_rows_get_independent_random_draws(spark):
    assert (
        with_random_draw(spark.range(6).select(F.lit(1).alias("id")), ["id"])
        .distinct()
        .count()
        == 6
    )


def test_tuned_model_is_accurate_on_holdout_set(spark, reports_dir):
    staged_df = modelling.deaths_score_to_staging(spark, reports_dir)
    assert_rows_equal(
        staged_df.select("report_id", "cases", "deaths", "country_name"),
        [(r[0], *r[5:8]) for r in VALID_REPORTS],
    )
    rows = staged_df.collect()
    country_counts = Counter(
        report[7] for report in generate_synthetic_reports() if report[7] is not None
    )
    ranked_countries = sorted(
        country_counts, key=lambda country: (-country_counts[country], country)
    )
    assert all(
        ranked_countries[row.country_ml_index] == row.country_name for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out]
    assert 0.25 <= len(holdout_rows) / len(rows) <= 0.35
    training_mean = fmean(
        row.deaths for row in rows if not row.held_out and row.deaths is not None
    )
    assert_good_predictions(holdout_rows, "prediction", training_mean)


def test_grid_search_flags_candidate_with_lowest_mae(spark, reports_dir):
    rows = modelling.deaths_model_grid_search(spark, reports_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (10, 210),
        (10, 250),
        (15, 210),
        (15, 250),
    ]
    best = min(rows, key=lambda row: (row.cv_mae, row.max_depth, row.max_bins))
    assert [row for row in rows if row.is_best] == [best]
    assert best.cv_mae <= 0.1 * best.baseline_mae


def make_noisy_training_set(spark, num_reports):
    """Build a training set from distinct reports so trees reach full depth. Each appears up to three times."""
    rng, rows = random.Random(5), []
    for i in range(num_reports):
        day = rng.randint(1, 28)
        month = rng.randint(1, 12)
        country = i % 250
        cases = rng.randint(-5, 900)
        deaths = cases * (country % 7 + 1) + 40 * day + 90 * month + rng.randint(0, 50)
        rows += [
            (f"land {country}", day, month, 2022, cases, deaths, i % 3)
        ] * rng.randint(1, 3)
    schema = "country_name string, rep_day int, rep_month int, rep_year int, cases int, deaths int, fold int"
    countries = [(f"land {i}", i) for i in range(250)]
    country_index_df = create_small_dataframe(
        spark, countries, "country_name string, country_ml_index int"
    )
    return TrainingSet(create_small_dataframe(spark, rows, schema), country_index_df)


def error_of_own_fit(training, candidate, fold):
    scored = (
        training.fit(candidate, without_fold=fold)
        .predict(training.examples.filter(f"fold = {fold}"))
        .collect()
    )
    return fmean(
        [abs(row.prediction - row.deaths) for row in scored],
        [row.weight for row in scored],
    )


def get_last_job_id(spark):
    spark.range(1).collect()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_grid_search_runs_fewer_jobs_than_total_tree_levels(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("loadbay.scoring.model.TREES", 1)
    rand = random.Random(7).randint
    reports = [
        (n, None, rand(1, 28), rand(1, 12), 2022, rand(0, 900), rand(0, 90), "Avalor")
        for n in range(2000)
    ]
    odd_tables.write_table(tmp_path, "case_reports", reports)
    start_job_id = get_last_job_id(spark)
    rows = modelling.deaths_model_grid_search(spark, str(tmp_path)).collect()
    assert get_last_job_id(spark) - start_job_id < 3 * sum(
        row.max_depth for row in rows
    )


def test_cross_validation_shares_passes_and_matches_standalone_fit_errors(
    spark, monkeypatch
):
    monkeypatch.setattr("loadbay.scoring.model.TREES", 2)
    training = make_noisy_training_set(spark, 3000)
    start_job_id = get_last_job_id(spark)
    tuning_result = training.tune()
    standalone_passes = 2 * 3 * sum(candidate.max_depth for candidate in PARAM_GRID)
    assert get_last_job_id(spark) - start_job_id < standalone_passes / 3
    for candidate in (PARAM_GRID[0], PARAM_GRID[-1]):
        expected = fmean(
            parallel_map(
                spark, partial(error_of_own_fit, training, candidate), range(3)
            )
        )
        assert tuning_result.errors[candidate] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(("reports", "partitions"), [(2, 1), (900, 5)])
def test_trial_error_matches_standalone_fit_regardless_of_partitioning(
    spark, monkeypatch, reports, partitions
):
    monkeypatch.setattr("loadbay.scoring.model.TREES", 1)
    training = make_noisy_training_set(spark, reports)
    candidate = Hyperparameters(max_depth=4)
    train_df = training.examples.filter("fold <> 0")
    edges = validation.compute_bin_edges(train_df, train_df.count(), candidate.max_bins)
    trial = validation.Trial(
        0,
        candidate.max_depth,
        edges,
        CountryEncoder(250, min(210, train_df.count())).digits(),
    )
    errors = validation.errors_on_unseen(
        training.examples.repartition(partitions), [trial], rounds=1
    )
    assert errors == pytest.approx(
        [error_of_own_fit(training, candidate, 0)], rel=1e-12
    )


def make_first_fold_holdout_trial(training, candidate):
    train_df = training.examples.filter("fold <> 0")
    edges = validation.compute_bin_edges(train_df, train_df.count(), candidate.max_bins)
    return validation.Trial(
        0,
        candidate.max_depth,
        edges,
        CountryEncoder(training.countries.count(), 210).digits(),
    )


def test_tree_levels_need_separate_passes_only_while_a_node_exceeds_max_weight(
    spark, monkeypatch
):
    examples_df = (
        training := make_noisy_training_set(spark, 1500)
    ).examples.repartition(3)
    trials = [
        make_first_fold_holdout_trial(training, Hyperparameters(depth))
        for depth in (2, 15)
    ]
    monkeypatch.setattr(validation, "WEIGHT_PER_GROUP", 100, raising=False)
    job_counts, errors = [], []
    for max_node_weight in (10_000, 100, 0):
        monkeypatch.setattr(
            validation, "MOST_NODE_WEIGHT", max_node_weight, raising=False
        )
        start_job_id = get_last_job_id(spark)
        errors.append(validation.errors_on_unseen(examples_df, trials, rounds=1))
        job_counts.append(get_last_job_id(spark) - start_job_id)
    assert errors[0] == errors[1] == errors[2]
    assert job_counts[0] < job_counts[1] < 15 < job_counts[2]


def test_examples_with_identical_bins_are_merged_without_changing_error(
    spark, monkeypatch
):
    monkeypatch.setattr("loadbay.scoring.model.TREES", 2)
    date_exprs = "1 AS rep_day", "int(id % 4) AS rep_month", "2022 AS rep_year"
    count_exprs = (
        "int(id % 25) AS cases",
        "int(id % 25 * (id % 4 + 1) * 40 + id DIV 100) AS deaths",
    )
    df = spark.range(0, 14_000, 1, 1).selectExpr(
        "'Avalor' AS country_name", *date_exprs, *count_exprs, "int(id % 3) AS fold"
    )
    training = TrainingSet(
        df,
        create_small_dataframe(
            spark, [("Avalor", 0)], "country_name string, country_ml_index int"
        ),
    )
    grow_trees = validation._grow_trees
    example_counts = []
    candidate = Hyperparameters(max_depth=5)

    def grow_trees_spy(blocks, trials):
        example_counts.append(sum(len(block.labels) for block in blocks.collect()))
        return grow_trees(blocks, trials)

    monkeypatch.setattr(validation, "_grow_trees", grow_trees_spy)
    errors = validation.errors_on_unseen(
        training.examples,
        [make_first_fold_holdout_trial(training, candidate)],
        rounds=2,
    )
    assert errors == pytest.approx(
        [error_of_own_fit(training, candidate, 0)], rel=1e-12
    )
    assert example_counts == [4 * 25, 4 * 25]


def test_best_candidate_refit_uses_few_passes_and_matches_standalone_fit(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("loadbay.scoring.model.TREES", 3)
    training = make_noisy_training_set(spark, 1500)
    candidate = PARAM_GRID[-1]
    validation_end_job_ids = []

    def validation_spy(*args):
        errors = validation.errors_on_unseen(*args)
        validation_end_job_ids.append(get_last_job_id(spark))
        return errors

    monkeypatch.setattr("loadbay.scoring.model.errors_on_unseen", validation_spy)
    tuned_model = training.tune([candidate]).model
    assert get_last_job_id(spark) - validation_end_job_ids[0] < 2 * candidate.max_depth
    tuned_model.save(str(tmp_path / "model"))
    standalone_model = training.fit(candidate)
    partly_unseen_df = make_noisy_training_set(spark, 3000).examples
    for model in (tuned_model, DeathsModel.load(spark, str(tmp_path / "model"))):
        assert (
            model.predict(partly_unseen_df).collect()
            == standalone_model.predict(partly_unseen_df).collect()
        )
        assert list(model.trees.featureImportances) == pytest.approx(
            list(standalone_model.trees.featureImportances)
        )


@pytest.mark.parametrize("reports", [1, 2])
def test_refit_handles_minimal_training_set(spark, monkeypatch, reports):
    monkeypatch.setattr("loadbay.scoring.model.TREES", 2)
    training = make_noisy_training_set(spark, reports)
    scored = training.refit(Hyperparameters()).predict(training.examples).collect()
    assert len(scored) == reports
    assert all(row.prediction == row.deaths for row in scored)


def test_boosting_rounds_never_increase_training_error(spark, reports_dir):
    rounds = (
        modelling.deaths_boosting_rounds(spark, reports_dir)
        .orderBy("round_no")
        .collect()
    )
    assert [row.round_no for row in rounds] == list(range(1, 11))
    assert all(
        current.train_rmse <= previous.train_rmse + 1e-6
        for previous, current in pairwise(rounds)
    )
    assert len({row.baseline_mae for row in rounds}) == 1
    assert rounds[-1].held_out_mae <= 0.1 * rounds[-1].baseline_mae


def test_saved_model_scores_new_reports_including_unseen_countries(spark, reports_dir):
    new_reports = [
        report
        for report in VALID_REPORTS
        if report[12] is None or report[12] >= datetime(2022, 7, 1)
    ]
    staged_df = modelling.reports_stream_scoring(spark, reports_dir)
    assert_rows_equal(
        staged_df.select("report_id", "country_name"),
        [(report[0], report[7]) for report in new_reports],
    )
    assert_good_predictions(
        staged_df.collect(),
        "prediction",
        fmean(r[6] for r in VALID_REPORTS if r[6] is not None),
    )


def test_datamart_refresh_replaces_old_scores_with_one_fact_per_report_and_country_match(
    spark, reports_dir
):
    country_codes = {"Avalor": ["AVA"], "Twice": ["TW1", "TW2"]}
    expected = [
        (country, cases, deaths, code, datetime(year, month, day) if day == 1 else None)
        for _, _, day, month, year, cases, deaths, country, *_ in VALID_REPORTS
        for code in country_codes.get(country, [None])
    ]
    facts_df = reporting.datamart_refresh(spark, reports_dir)
    assert_rows_equal(
        facts_df.select(
            "country_name", "cases", "deaths", "country_code", "date_recorded"
        ),
        expected,
    )
    assert_good_predictions(
        facts_df.collect(),
        "predicted_deaths",
        fmean(r[6] for r in VALID_REPORTS if r[6] is not None),
    )


def test_holdout_labels_do_not_leak_into_training_set(spark, reports_dir):
    reports_df = read_source(spark, reports_dir, "case_reports")
    countries_df = features.build_country_index(reports_df)
    split_df = with_holdout_split(
        features.select_complete_reports(reports_df).distinct()
    )
    relabeled_df = split_df.withColumn(
        "deaths", F.when(F.col("held_out"), 10_000).otherwise(F.col("deaths"))
    )
    resplit_df = with_holdout_split(relabeled_df.drop("held_out", "fold"))
    before_df, after_df = (
        TrainingSet(df.filter("NOT held_out"), countries_df).examples
        for df in (split_df, resplit_df)
    )
    assert_rows_equal(before_df, after_df)


def test_rare_countries_are_predicted_accurately_when_cardinality_exceeds_max_bins(
    spark, tmp_path
):
    rng = random.Random(3)
    deaths = {f"land {i:03}": rng.choice((0, 400, 1000)) for i in range(300)}
    reports = [
        (0, None, 1, 1, 2022, 5, deaths[country], country)
        for country in (*deaths, *list(deaths)[:200])
    ]
    odd_tables.write_table(tmp_path, "case_reports", reports)
    reports = read_source(spark, str(tmp_path), "case_reports")
    valid_df = features.select_complete_reports(reports)
    scored = (
        TrainingSet(valid_df, features.build_country_index(reports))
        .fit(Hyperparameters())
        .score(valid_df)
        .collect()
    )
    assert {row.country_ml_index for row in scored} == set(range(300))
    assert max(abs(row.prediction - row.deaths) for row in scored) <= 1


def test_training_requires_labeled_reports(spark, tmp_path):
    odd_tables.write_table(
        tmp_path, "case_reports", [(1, None, 1, 1, 2022, 5, None, "Avalor")]
    )
    with pytest.raises(LoadbayError, match="known deaths"):
        modelling.deaths_boosting_rounds(spark, str(tmp_path))
