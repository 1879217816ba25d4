"""Tests for model query accuracy, deterministic output columns and model persistence."""

import math
import random
from collections import defaultdict
from statistics import correlation, fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hazelot.models import evaluation
from hazelot.models.features import (
    FEATURES,
    INDEXED_FEATURE_CONFIG,
    CATEGORICAL_FEATURES,
    DEFAULT_FEATURE_CONFIG,
    FeatureEncoder,
    FeatureConfig,
)
from hazelot.models.forest import (
    REMAINING_LIFE,
    PRICE,
    ForestSettings,
    load_model,
    save_model,
    train_model,
    build_training_set,
)
from hazelot.plans.car_models import predict_and_store, train_and_save
from hazelot.plans.workspace import Workspace
from hazelot.queries import car_files, car_models
from hazelot.queries.dataset import read_table
from tests import awkward_data, brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    rows,
    read_table_rows,
    collect_sorted_rows,
)

SMALL_FOREST = ForestSettings(trees=4, max_depth=4)


def is_usable(car):
    numeric_values = [
        car[name]
        for name in ("year", "engine_size", "mileage", "car_doors", "owner_count")
    ]
    return (
        None not in numeric_values
        and math.isfinite(car["engine_size"])
        and car["year"] != 2026
    )


def is_complete(car):
    return is_usable(car) and all(
        car[name] is not None for name in CATEGORICAL_FEATURES
    )


def years_since_2005(car):
    return max(car["year"] - 2005, 0)


def mean_absolute_deviation(values, centre=None):
    centre = fmean(values) if centre is None else centre
    return fmean(abs(value - centre) for value in values)


def expected_prediction_rows(cars, columns, indexed):
    """Yield the expected values of the deterministic ``columns`` for each scorable car."""
    vocabulary = {
        name: sorted({car[name] for car in cars} - {None})
        for name in ("brand", "model")
    }
    for car in filter(is_usable if indexed else is_complete, cars):
        if not indexed:
            labels = {f"{name}_name": car[name] for name in vocabulary}
            car = (
                car
                | labels
                | {name: vocabulary[name].index(car[name]) for name in vocabulary}
            )
        car = car | {
            "mileage_per_year": float(
                np.round(car["mileage"] / (2026 - car["year"]), 2)
            )
        }
        yield {name: car[name] for name in columns}


def assert_mae_within_bound(predictions, targets, max_mae_fn):
    non_null_targets = [target for target in targets if target is not None]
    assert min(non_null_targets) <= min(predictions) and max(predictions) <= max(
        non_null_targets
    )
    assert fmean(
        abs(p - target) for p, target in zip(predictions, targets) if target is not None
    ) <= max_mae_fn(non_null_targets)


def assert_correlates_with_mean_prices(scored_cars, training_cars):
    """Assert that predictions correlate with the mean training price for each brand and year."""
    prices_by_brand_year = defaultdict(list)
    for car in training_cars:
        prices_by_brand_year[car["brand"], car["year"]].append(car["price"])
    pairs = [
        (price, fmean(prices))
        for car, price in scored_cars
        if (prices := prices_by_brand_year[car["brand"], car["year"]])
    ]
    assert correlation(*zip(*pairs)) >= 0.7


@pytest.fixture
def scratch(monkeypatch):
    """Capture the scratch workspaces that queries create during the test."""
    workspaces = []
    original_scratch = Workspace.scratch
    monkeypatch.setattr(
        Workspace,
        "scratch",
        lambda *args, **kwargs: workspaces.append(original_scratch(*args, **kwargs))
        or workspaces[-1],
    )
    return workspaces


@pytest.fixture(scope="module")
def listings(sample_dir):
    return {car["car_id"]: car for car in read_table_rows(sample_dir, "car_listings")}


@pytest.fixture(scope="module")
def priced(listings):
    return [
        car
        for car in listings.values()
        if is_complete(car) and car["price"] is not None
    ]


@pytest.mark.parametrize(
    ("query", "target", "indexed"),
    [
        (car_models.price_predictions, PRICE, False),
        (car_models.life_predictions, REMAINING_LIFE, False),
        (car_models.indexed_price_predictions, PRICE, True),
        (car_models.indexed_life_predictions, REMAINING_LIFE, True),
    ],
    ids=["price", "life", "indexed price", "indexed life"],
)
def test_predictions_cover_valid_rows_and_beat_mean_baseline(
    spark, sample_dir, listings, query, target, indexed
):
    result_df = query(spark, sample_dir)
    *exact_cols, prediction_col = result_df.columns
    assert_same_rows(
        result_df.select(*exact_cols),
        list(expected_prediction_rows(listings.values(), exact_cols, indexed)),
    )
    car_ids, predictions = zip(
        *collect_sorted_rows(result_df, "car_id", prediction_col)
    )
    if target == PRICE:
        assert_mae_within_bound(
            predictions,
            [listings[car_id]["price"] for car_id in car_ids],
            lambda prices: 0.4 * mean_absolute_deviation(prices),
        )
    else:
        assert_mae_within_bound(
            predictions,
            [years_since_2005(listings[car_id]) for car_id in car_ids],
            lambda _: 0.5,
        )


@pytest.mark.parametrize(
    ("query", "indexed"),
    [(car_files.prices_end_to_end, False), (car_files.indexed_end_to_end, True)],
)
def test_end_to_end_jobs_score_all_valid_cars(spark, sample_dir, query, indexed):
    result_df = query(spark, sample_dir)
    cars = brute_force.car_table(sample_dir)
    exact_cols = [
        name for name in result_df.columns if not name.startswith("predicted_")
    ]
    expected = list(expected_prediction_rows(cars, exact_cols, indexed))
    assert_same_rows(result_df.select(*exact_cols), expected)
    valid_cars = filter(is_usable if indexed else is_complete, cars)
    prices = {
        tuple(row.values()): car["price"] for row, car in zip(expected, valid_cars)
    }
    actual = rows(result_df)
    targets = [prices[tuple(row[name] for name in exact_cols)] for row in actual]
    assert_mae_within_bound(
        [row["predicted_price"] for row in actual],
        targets,
        lambda values: 0.4 * mean_absolute_deviation(values),
    )
    if indexed:
        assert_mae_within_bound(
            [row["predicted_car_age"] for row in actual],
            list(map(years_since_2005, actual)),
            lambda _: 0.5,
        )


def test_training_summary(spark, sample_dir, listings, priced, scratch):
    [summary], prices = rows(car_models.price_training(spark, sample_dir)), [
        car["price"] for car in priced
    ]
    assert 0 <= summary.pop("mae") <= 0.4 * mean_absolute_deviation(prices)
    counts = [len(prices), len(listings) - len(prices)]
    expected = [
        *counts,
        min(prices),
        max(prices),
        fmean(prices),
        mean_absolute_deviation(prices),
        100,
    ]
    assert list(summary.values()) == pytest.approx(expected)
    exclusion_reasons = {
        car_id: "no_price" if is_complete(car) else "incomplete"
        for car_id, car in listings.items()
        if car not in priced
    }
    assert collect_sorted_rows(
        scratch[0].report("untrained").read(), "car_id", "reason"
    ) == sorted(exclusion_reasons.items())


def test_holdout_error(spark, sample_dir, priced):
    splits = {"test": [], "train": []}
    for car in priced:
        splits["train" if car["car_id"] % 5 else "test"].append(car["price"])
    report = rows(car_models.holdout_error(spark, sample_dir))
    assert sorted(row["split"] for row in report) == list(splits)
    for row in report:
        prices = splits[row["split"]]
        baseline_mae = mean_absolute_deviation(prices, fmean(splits["train"]))
        expected = [
            len(prices),
            pstdev(prices),
            baseline_mae,
            1 - (row["rmse"] / pstdev(prices)) ** 2,
        ]
        assert [
            row[name] for name in ("cars", "price_std", "baseline_mae", "r2")
        ] == pytest.approx(expected)
        assert 0 <= row["mae"] <= min(row["rmse"], row["baseline_mae"] / 2)


def test_tuning_selects_depth_with_lowest_mae(spark, sample_dir, priced, scratch):
    report = rows(car_models.tuned_depth(spark, sample_dir))
    holdout_count = sum(car["car_id"] % 5 == 0 for car in priced)
    assert [(row["max_depth"], row["test_cars"]) for row in report] == [
        (depth, holdout_count) for depth in (4, 7, 10)
    ]
    [best] = [row for row in report if row["best"]]
    assert best["mae"] == min(row["mae"] for row in report) <= best["baseline_mae"] / 2
    saved_model = load_model(spark, scratch[0].model(PRICE))
    cars_df = read_table(spark, sample_dir, "car_listings")
    [(mae,)] = collect_sorted_rows(
        saved_model.score(cars_df.filter("car_id % 5 = 0")).selectExpr(
            "avg(abs(predicted_price - price))"
        )
    )
    assert (saved_model.forest.getMaxDepth(), mae) == (
        best["max_depth"],
        pytest.approx(best["mae"]),
    )


def test_car_age_has_highest_feature_importance(spark, sample_dir):
    report = rows(car_models.feature_importance(spark, sample_dir))
    assert [(row["position"], row["feature"]) for row in report] == list(
        enumerate(FEATURES)
    )
    assert [
        row["rank"] for row in sorted(report, key=lambda row: -row["importance"])
    ] == list(range(1, 11))
    assert sum(row["importance"] for row in report) == pytest.approx(1)
    assert report[FEATURES.index("car_age")]["rank"] == 1


def test_error_by_brand(spark, sample_dir, priced):
    report = rows(car_models.error_by_brand(spark, sample_dir))
    assert len(report) == len({car["brand"] for car in priced})
    for row in report:
        prices = [car["price"] for car in priced if car["brand"] == row["brand"]]
        assert (row["cars"], row["mean_price"]) == pytest.approx(
            (len(prices), fmean(prices))
        )
        assert abs(row["mean_predicted"] - row["mean_price"]) <= row["mae"] + 1e-6
    overall_mae = sum(row["mae"] * row["cars"] for row in report) / len(priced)
    assert overall_mae <= 0.4 * mean_absolute_deviation(
        [car["price"] for car in priced]
    )


def test_outliers_are_flagged_using_out_of_fold_predictions(spark, sample_dir, priced):
    report = collect_sorted_rows(car_models.price_outliers(spark, sample_dir))
    assert [row[:2] for row in report] == sorted(
        (car["car_id"], car["price"]) for car in priced
    )
    assert_mae_within_bound(
        [row[2] for row in report],
        [row[1] for row in report],
        lambda prices: mean_absolute_deviation(prices) / 2,
    )
    for _, price, predicted, outlier_label in report:
        assert outlier_label == (
            "low"
            if price < predicted / 2
            else "high" if price > 2 * predicted else "fair"
        )


def test_new_cars_are_scored_or_quarantined(
    spark, sample_dir, listings, priced, scratch
):
    known_labels = {
        (name, car[name]) for car in listings.values() for name in CATEGORICAL_FEATURES
    }
    inquiries = {
        car["inquiry_id"]: car for car in read_table_rows(sample_dir, "car_inquiries")
    }
    report = collect_sorted_rows(car_models.new_car_prices(spark, sample_dir))
    assert [row[0] for row in report] == sorted(inquiries)
    for inquiry_id, status, price in report:
        car = inquiries[inquiry_id]
        all_labels_known = all(
            (name, car[name]) in known_labels for name in CATEGORICAL_FEATURES
        )
        assert status == (
            "incomplete"
            if not is_complete(car)
            else "scored" if all_labels_known else "unseen_label"
        )
        assert (price is not None) == (status == "scored")
    scored_cars = [
        (inquiries[inquiry_id], price)
        for inquiry_id, _, price in report
        if price is not None
    ]
    assert_correlates_with_mean_prices(scored_cars, priced)
    expected_quarantined = [
        inquiries[inquiry_id] | {"reason": status}
        for inquiry_id, status, _ in report
        if status != "scored"
    ]
    assert_same_rows(scratch[0].table("quarantine").read(), expected_quarantined)


@pytest.mark.parametrize(
    "recipe",
    [DEFAULT_FEATURE_CONFIG, FeatureConfig(indexed=True, as_of=2030)],
    ids=["standard", "indexed"],
)
def test_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path, recipe):
    model = train_model(
        read_table(spark, awkward_dir, "car_listings"), PRICE, recipe, SMALL_FOREST
    )
    save_model(model, str(tmp_path))
    inquiries_df = read_table(spark, awkward_dir, "car_inquiries")
    columns = ["inquiry_id", "rejection", "predicted_price"]
    expected = collect_sorted_rows(model.score(inquiries_df), *columns)
    assert (
        collect_sorted_rows(
            load_model(spark, str(tmp_path)).score(inquiries_df), *columns
        )
        == expected
    )
    assert (
        "unseen_label" in {rejection for _, rejection, _ in expected}
    ) != recipe.indexed


def test_holdout_prices_do_not_leak_into_training(spark, sample_dir):
    cars_df = read_table(spark, sample_dir, "car_listings")
    is_test = evaluation.assign_fold("car_id", 5) == 0
    perturbed_df = cars_df.withColumn(
        "price", when(is_test, 10**9).otherwise(col("price"))
    )
    reports = [
        evaluation.evaluate_holdout(df, is_test, settings=SMALL_FOREST)
        for df in (cars_df, perturbed_df)
    ]
    errors = [dict(collect_sorted_rows(report, "split", "mae")) for report in reports]
    assert errors[0]["train"] == pytest.approx(errors[1]["train"])


def cars_priced_by_model(spark, num_labels, each):
    prices = random.Random(1).choices(range(1000, 50_000), k=num_labels)
    data = [
        (None, f"m{i % num_labels}", 2000 + i % 7, 1.0, "f", "t", i, 4, 1, price)
        for i, price in enumerate(prices * each)
    ]
    return create_df(spark, f"{awkward_data.CAR_SCHEMA}, price bigint", data)


@pytest.mark.parametrize("labels", [255, 256, 600])
def test_indexed_features_stay_categorical_at_high_cardinality(spark, labels):
    cars_df = cars_priced_by_model(spark, labels, each=10)
    model = train_model(
        cars_df, PRICE, INDEXED_FEATURE_CONFIG, ForestSettings(trees=10)
    )
    predictions, prices = zip(
        *collect_sorted_rows(model.score(cars_df), "predicted_price", "price")
    )
    assert_mae_within_bound(
        predictions, prices, lambda values: 0.4 * mean_absolute_deviation(values)
    )


def test_insufficient_training_data_raises_clear_error(spark):
    cars_df = cars_priced_by_model(spark, 600, each=1)
    with pytest.raises(ValueError, match="model has 601 codes"):
        train_model(cars_df, PRICE, INDEXED_FEATURE_CONFIG, SMALL_FOREST)
    with pytest.raises(ValueError, match="no car is complete"):
        train_model(cars_df, PRICE, DEFAULT_FEATURE_CONFIG, SMALL_FOREST)


def test_training_is_deterministic_across_parallelism_and_partitioning(
    spark, monkeypatch
):
    cars_df = cars_priced_by_model(spark, 50, each=60)
    cars_df = cars_df.union(cars_df.withColumns({"mileage": lit(1), "year": lit(2020)}))
    forest_dumps = []
    for cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        training_set = build_training_set(
            cars_df.repartition(cores),
            FeatureEncoder.fit(cars_df, INDEXED_FEATURE_CONFIG),
            PRICE,
        )
        assert training_set.examples.count() == training_set.rows == 6000
        forest_dumps.append(
            training_set.fit(SMALL_FOREST).forest.toDebugString.partition("\n")[2]
        )
    assert forest_dumps[0] == forest_dumps[1]


def test_perturbing_fold_prices_only_changes_other_fold_predictions(spark, sample_dir):
    cars_df = read_table(spark, sample_dir, "car_listings")
    is_first_fold = evaluation.assign_fold("car_id", 2) == 0
    perturbed_df = cars_df.withColumn(
        "price", col("price") * when(is_first_fold, 100).otherwise(1)
    )
    before_df, after_df = (
        evaluation.detect_price_outliers(df, "car_id", settings=SMALL_FOREST)
        for df in (cars_df, perturbed_df)
    )
    for fold_filter, expect_unchanged in (
        (is_first_fold, True),
        (~is_first_fold, False),
    ):
        predictions = [
            collect_sorted_rows(
                scored_df.filter(fold_filter), "car_id", "predicted_price"
            )
            for scored_df in (before_df, after_df)
        ]
        assert (predictions[0] == predictions[1]) == expect_unchanged


def test_training_and_scoring_scan_input_four_times(spark, sample_dir, workspace):
    def count_scan(batches):
        scan_count.add(1)
        return batches

    scan_count = spark.sparkContext.accumulator(0)
    cars_df = read_table(spark, sample_dir, "car_listings")
    cars_df = cars_df.coalesce(1).mapInArrow(count_scan, cars_df.schema)
    train_and_save(cars_df, workspace.model(PRICE), settings=SMALL_FOREST)
    predict_and_store(
        cars_df,
        workspace.model(PRICE),
        workspace.table("prices"),
        ["car_id"],
        workspace.report("unscored"),
    )
    assert scan_count.value == 4


def test_published_tables_reflect_cars_and_predictions_per_run(
    spark, sample_dir, scratch
):
    actual = rows(car_files.published_tables(spark, sample_dir))
    source_files = read_table_rows(sample_dir, "car_files")
    for run_no, depth in ((1, 7), (2, 12)):
        available_files = [
            file
            for file in source_files
            if run_no == 2 or file["modified_at"] < car_files.NEW_YEAR
        ]
        cars = brute_force.loaded_cars(
            {
                f["file_name"]: f["content"]
                for f in available_files
                if f["file_name"].endswith(".csv")
            }
        )
        brands = sorted({car["brand"] for car in cars} - {None})
        run_rows = [row for row in actual if row["run_no"] == run_no]
        assert len(run_rows) == len({car["brand"] for car in cars})
        for row in run_rows:
            brand_cars = [car for car in cars if car["brand"] == row["brand"]]
            scored_count = sum(map(is_complete, brand_cars))
            expected = (
                len(brand_cars),
                scored_count,
                brands.index(row["brand"]) if scored_count else None,
                depth,
            )
            assert (
                row["cars"],
                row["predictions"],
                row["brand_code"],
                row["max_depth"],
            ) == expected
    pairs = [
        (row["mean_price"], row["mean_predicted"])
        for row in run_rows
        for _ in range(row["predictions"])
    ]
    assert correlation(*zip(*(pair for pair in pairs if None not in pair))) >= 0.7
    assert [len(spark.table(name).columns) for name in scratch[0].names.values()] == [
        12,
        8,
    ]
