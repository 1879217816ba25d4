"""Training and batch scoring jobs for the car models."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hazelot.models.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureEncoder,
    FeatureConfig,
    filter_accepted,
    filter_rejected,
)
from hazelot.models.forest import (
    PRICE,
    CarModel,
    ForestSettings,
    load_model,
    save_model,
    build_training_set,
)
from hazelot.operators.encoding import code_column
from hazelot.session import materialize
from hazelot.sources.tables import Table

SCORED = "scored"


def train_and_save(
    cars: DataFrame,
    model_folder: str,
    target: str = PRICE,
    feature_config: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    settings: ForestSettings | None = None,
    left_out: Table | None = None,
    properties: Mapping[str, Any] | None = None,
) -> CarModel:
    """Train a model on ``cars`` and publish it to ``model_folder``.

    Car ages are relative to the year ``feature_config.as_of``. Rows that are incomplete or lack the
    target are excluded from training and written to ``left_out``, if given, with the rejection reason.
    """
    training_set = build_training_set(
        cars, FeatureEncoder.fit(cars, feature_config), target
    )
    if left_out:
        left_out.overwrite(training_set.left_out)
    model = training_set.fit(settings)
    save_model(model, model_folder, properties)
    return model


def prediction_columns(model: CarModel) -> list[Column | str]:
    """Return the columns of a model's predictions table, pairing alphabetical category codes with their labels."""
    if model.encoder.recipe.indexed:
        return ["brand", "model", "year", "mileage", model.prediction]
    category_columns = [
        column
        for name in ("brand", "model")
        for column in (
            col(code_column(name)).alias(name),
            col(name).alias(f"{name}_name"),
        )
    ]
    return [
        *category_columns,
        "year",
        "mileage",
        *(["mileage_per_year"] if model.target == PRICE else []),
        model.prediction,
    ]


def predict_and_store(
    cars: DataFrame,
    model_folder: str,
    predictions_table: Table,
    passthrough_columns: Sequence[str] = (),
    unscored_table: Table | None = None,
) -> None:
    """Score ``cars`` with the saved model, without refitting, and overwrite ``predictions_table``.

    ``passthrough_columns`` lists extra columns to include, such as an ID. Rows that cannot be scored are
    written to ``unscored_table``, if given, with the rejection reason.
    """
    model = load_model(cars.sparkSession, model_folder)
    is_scored = col("rejection").isNull()
    scored = model.score(cars).select(
        "rejection",
        when(is_scored, struct(*passthrough_columns, *prediction_columns(model))).alias(
            "predicted"
        ),
        when(~is_scored, struct(*cars.columns)).alias("unscored"),
    )
    if unscored_table:
        # Materialize to avoid scoring twice. Each row holds only the columns its destination table needs.
        scored = materialize(scored)
        unscored_table.overwrite(filter_rejected(scored, ["unscored.*"]))
    predictions_table.overwrite(filter_accepted(scored).select("predicted.*"))


def score_new_cars(
    cars: DataFrame, id_column: str, model_folder: str, quarantine_table: Table
) -> DataFrame:
    """Return each new car's ``status`` and prediction, if scored. Write rejected rows to ``quarantine_table``."""
    model = load_model(cars.sparkSession, model_folder)
    scored = materialize(model.score(cars).drop("features"))
    quarantine_table.overwrite(filter_rejected(scored, cars.columns))
    return scored.select(id_column, scoring_status(), model.prediction)


def scoring_status() -> Column:
    """Return the ``status`` column: 'scored' or the rejection reason."""
    return coalesce("rejection", lit(SCORED)).alias("status")
