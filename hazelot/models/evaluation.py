"""Price model evaluation: error metrics, feature importance, depth tuning and outlier detection."""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from hazelot.models.features import (
    FEATURES,
    DEFAULT_FEATURE_CONFIG,
    FeatureEncoder,
    FeatureConfig,
    filter_accepted,
)
from hazelot.models.forest import PRICE, CarModel, ForestSettings, build_training_set
from hazelot.operators.columns import union_batches
from hazelot.session import run_concurrently

# A listing is an outlier if its price and the prediction differ by more than this factor.
OUTLIER_FACTOR = 2


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign each row a fold from 0 to ``num_folds - 1``, derived deterministically from its id."""
    return pmod(col(id_column), lit(num_folds))


def compute_residuals(model: CarModel, cars: DataFrame) -> DataFrame:
    """Return the scorable cars with a non-null target, adding the prediction ``error``."""
    scored_df = filter_accepted(model.score(cars)).filter(col(model.target).isNotNull())
    return scored_df.withColumn("error", col(model.prediction) - col(model.target))


def summarize_training(model: CarModel, cars: DataFrame) -> DataFrame:
    """Return one row of metrics on the training ``cars``, including a baseline that always predicts their mean."""
    target = when(col("rejection").isNull(), col(model.target))
    return model.score(cars).agg(
        count(target).alias("rows_trained"),
        count_if(target.isNull()).alias("rows_rejected"),
        F.min(target).alias(f"min_{model.target}"),
        F.max(target).alias(f"max_{model.target}"),
        avg(target).alias(f"mean_{model.target}"),
        avg(F.abs(target - model.training_mean)).alias("baseline_mae"),
        lit(model.forest.getNumTrees).cast("bigint").alias("trees"),
        avg(F.abs(target - col(model.prediction))).alias("mae"),
    )


def compute_error_by_group(
    model: CarModel, cars: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute the mean target, mean prediction and mean absolute error for each group of ``cars``."""
    return (
        compute_residuals(model, cars)
        .groupBy(*group_columns)
        .agg(
            count("*").alias("cars"),
            avg(model.target).alias(f"mean_{model.target}"),
            avg(model.prediction).alias("mean_predicted"),
            _mean_absolute_error(),
        )
    )


def feature_importance(model: CarModel) -> DataFrame:
    """Return each feature's importance (its share of the forest's squared error reduction) and rank."""
    importances = model.forest.featureImportances.toArray().tolist()
    positions = range(len(FEATURES))
    ranking = sorted(positions, key=lambda position: -importances[position])
    table = {
        "feature": FEATURES,
        "position": pa.array(positions, pa.int32()),
        "importance": importances,
        "rank": pa.array(
            [ranking.index(position) + 1 for position in positions], pa.int32()
        ),
    }
    return model.encoder.vocabulary.codes.sparkSession.createDataFrame(pa.table(table))


def evaluate_holdout(
    cars: DataFrame,
    is_test: Column,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Fit a price model on the train split and report error metrics for both the train and test splits."""
    training_set = build_training_set(
        cars.filter(~is_test), FeatureEncoder.fit(cars, recipe), PRICE
    )
    metrics_df = (
        compute_residuals(training_set.fit(settings), cars)
        .groupBy(when(is_test, "test").otherwise("train").alias("split"))
        .agg(
            count("*").alias("cars"),
            stddev_pop(PRICE).alias("price_std"),
            _baseline_error(training_set.mean),
            _mean_absolute_error(),
            sqrt(avg(col("error") ** 2)).alias("rmse"),
        )
    )
    return metrics_df.withColumn("r2", 1 - try_divide("rmse", "price_std") ** 2)


def tune_depth(
    cars: DataFrame,
    is_test: Column,
    depths: Sequence[int],
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    settings: ForestSettings | None = None,
) -> tuple[CarModel, DataFrame]:
    """Train a price model per depth; return the one with the lowest holdout MAE and the metrics for each depth."""
    spark, settings = cars.sparkSession, settings or ForestSettings()
    training_set = build_training_set(
        cars.filter(~is_test), FeatureEncoder.fit(cars, recipe), PRICE
    )

    def run_trial(depth: int) -> tuple[CarModel, dict]:
        model = training_set.fit(replace(settings, max_depth=depth))
        metrics = [
            count("*").alias("test_cars"),
            _baseline_error(training_set.mean),
            _mean_absolute_error(),
        ]
        return model, {
            "max_depth": depth,
            **compute_residuals(model, cars.filter(is_test))
            .agg(*metrics)
            .first()
            .asDict(),
        }

    trials = run_concurrently(spark, run_trial, sorted(set(depths)))
    if not trials[0][1]["test_cars"]:
        raise ValueError("no priced, complete car is held out")
    best_model, best_row = min(trials, key=lambda trial: trial[1]["mae"])
    results = pa.Table.from_pylist(
        [row | {"best": row is best_row} for _, row in trials]
    )
    return best_model, spark.createDataFrame(results).withColumn(
        "max_depth", col("max_depth").cast("int")
    )


def detect_price_outliers(
    cars: DataFrame,
    id_column: str,
    num_folds: int = 2,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Compare priced cars with their out-of-fold predictions and add a ``verdict`` of low, high or fair."""
    encoder = FeatureEncoder.fit(cars, recipe)
    fold = assign_fold(id_column, num_folds)

    def score_fold(fold_index: int) -> DataFrame:
        model = build_training_set(cars.filter(fold != fold_index), encoder, PRICE).fit(
            settings
        )
        return compute_residuals(model, cars.filter(fold == fold_index))

    price = col(PRICE)
    predicted = col("predicted_price")
    verdict = (
        when(price < predicted / OUTLIER_FACTOR, "low")
        .when(price > predicted * OUTLIER_FACTOR, "high")
        .otherwise("fair")
    )
    return union_batches(
        run_concurrently(cars.sparkSession, score_fold, range(num_folds))
    ).withColumn("verdict", verdict)


def _mean_absolute_error() -> Column:
    return avg(F.abs("error")).alias("mae")


def _baseline_error(training_mean: float) -> Column:
    return avg(F.abs(col(PRICE) - training_mean)).alias("baseline_mae")
