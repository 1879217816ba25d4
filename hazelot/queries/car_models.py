"""Queries that train, apply and evaluate the car models."""

from pyspark.sql import Column, DataFrame, SparkSession

from hazelot.models import evaluation
from hazelot.models.features import (
    INDEXED_FEATURE_CONFIG,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from hazelot.models.forest import (
    REMAINING_LIFE,
    PRICE,
    load_model,
    save_model,
    train_model,
)
from hazelot.plans.car_models import predict_and_store, score_new_cars, train_and_save
from hazelot.plans.workspace import Workspace
from hazelot.queries.dataset import read_table

# Number of folds to split the cars into; one fold is held out for testing.
HOLDOUT_FOLDS = 5
TUNED_DEPTHS = (4, 7, 10)


def price_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the price model, and return a one-row summary of its training data and error."""
    workspace = Workspace.scratch(spark)
    cars = _load_listings(spark, data_dir)
    train_and_save(cars, workspace.model(PRICE), left_out=workspace.report("untrained"))
    return evaluation.summarize_training(
        load_model(spark, workspace.model(PRICE)), cars
    )


def price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved price model's predictions, with brand and model as both codes and names."""
    return _train_and_predict(spark, data_dir, PRICE, DEFAULT_FEATURE_CONFIG)


def life_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved remaining-useful-life model's predictions."""
    return _train_and_predict(spark, data_dir, REMAINING_LIFE, DEFAULT_FEATURE_CONFIG)


def indexed_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from the indexed price model, which handles null and unseen labels."""
    return _train_and_predict(spark, data_dir, PRICE, INDEXED_FEATURE_CONFIG)


def indexed_life_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from the indexed remaining-life model, which handles null and unseen labels."""
    return _train_and_predict(spark, data_dir, REMAINING_LIFE, INDEXED_FEATURE_CONFIG)


def new_car_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each inquiry with the saved model and return its predicted price or quarantine reason."""
    workspace = Workspace.scratch(spark)
    train_and_save(_load_listings(spark, data_dir), workspace.model(PRICE))
    inquiries = read_table(spark, data_dir, "car_inquiries")
    return score_new_cars(
        inquiries, "inquiry_id", workspace.model(PRICE), workspace.table("quarantine")
    )


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price model's error on the training and holdout sets."""
    return evaluation.evaluate_holdout(_load_listings(spark, data_dir), _is_holdout())


def tuned_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the max tree depth, save the best model and return the holdout error for each depth."""
    best_model, report = evaluation.tune_depth(
        _load_listings(spark, data_dir), _is_holdout(), TUNED_DEPTHS
    )
    save_model(best_model, Workspace.scratch(spark).model(PRICE))
    return report


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's feature importances."""
    return evaluation.feature_importance(train_model(_load_listings(spark, data_dir)))


def error_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price model's error per brand to show where its predictions are reliable."""
    cars = _load_listings(spark, data_dir)
    return evaluation.compute_error_by_group(train_model(cars), cars, "brand")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price, out-of-sample prediction and outlier classification."""
    classified_df = evaluation.detect_price_outliers(
        _load_listings(spark, data_dir), "car_id"
    )
    return classified_df.select("car_id", "price", "predicted_price", "verdict")


def _train_and_predict(
    spark: SparkSession, data_dir: str, target: str, feature_config: FeatureConfig
) -> DataFrame:
    workspace = Workspace.scratch(spark)
    cars = _load_listings(spark, data_dir)
    predictions = workspace.table(f"{target}_predictions")
    train_and_save(cars, workspace.model(target), target, feature_config)
    predict_and_store(
        cars,
        workspace.model(target),
        predictions,
        ["car_id"],
        workspace.report("unscored"),
    )
    return predictions.read()


def _is_holdout() -> Column:
    return evaluation.assign_fold("car_id", HOLDOUT_FOLDS) == 0


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")
