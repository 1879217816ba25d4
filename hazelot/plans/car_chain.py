"""End-to-end car pipelines, from raw files to predictions.

A run is identified by the version its predictions will get, and completes when they are published.
Each step stores that version and its input metadata with its output. After an interruption, the next call
uses this metadata to skip completed steps. After a completed run, the next call starts a new one, which
transforms only new files but reloads, retrains and rescores.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hazelot.functions.cars import AS_OF_YEAR
from hazelot.models.features import FeatureConfig
from hazelot.models.forest import REMAINING_LIFE, PRICE, ForestSettings
from hazelot.plans.car_files import (
    append_transformed_cars,
    replace_cars,
    transform_car_files,
)
from hazelot.plans.car_models import predict_and_store, train_and_save
from hazelot.plans.workspace import Workspace
from hazelot.schemas import CAR_KEY
from hazelot.session import run_concurrently
from hazelot.sources.outputs import OutputFolder
from hazelot.sources.tables import Table, ManifestStore, next_version


def run_price_pipeline(
    workspace: Workspace,
    now: datetime | None = None,
    as_of: int = AS_OF_YEAR,
    settings: ForestSettings | None = None,
) -> None:
    """Transform new files, overwrite the car table, train the price model and overwrite its predictions."""
    outputs = transform_new_files(workspace, now)
    run_metadata = {
        "run": _next_run_version(workspace, PRICE),
        "outputs": outputs.listing().count(),
    }
    if workspace.cars.properties() != run_metadata:
        workspace.report("load").overwrite(
            replace_cars(outputs, workspace.cars, properties=run_metadata)
        )
    workspace.cars.declare()
    _train_and_predict(workspace, FeatureConfig(as_of=as_of), settings, PRICE)


def run_indexed_pipeline(
    workspace: Workspace,
    now: datetime | None = None,
    as_of: int = AS_OF_YEAR,
    settings: ForestSettings | None = None,
) -> None:
    """Transform and append new files, then train and apply the indexed price and remaining-life models."""
    workspace.report("load").overwrite(
        append_transformed_cars(transform_new_files(workspace, now), workspace.cars)
    )
    workspace.cars.declare()
    run_for_target = partial(
        _train_and_predict,
        workspace,
        FeatureConfig(indexed=True, as_of=as_of),
        settings,
    )
    run_concurrently(workspace.spark, run_for_target, [PRICE, REMAINING_LIFE])


def transform_new_files(
    workspace: Workspace,
    now: datetime | None = None,
    previous_outputs: DataFrame | None = None,
) -> OutputFolder:
    """Transform the workspace's new files, save the transform report and return the output folder."""
    outputs = OutputFolder(workspace.spark, workspace.transformed)
    report = transform_car_files(
        workspace.spark, workspace.landing, outputs, now, previous_outputs
    )
    workspace.report("transform").overwrite(report)
    return outputs


def predictions_table(workspace: Workspace, target: str) -> Table:
    """Return the predictions table for ``target``."""
    return workspace.table(f"{target}_predictions", hidden=CAR_KEY)


def _next_run_version(workspace: Workspace, target: str) -> int:
    return next_version(predictions_table(workspace, target).manifest())


def _train_and_predict(
    workspace: Workspace,
    recipe: FeatureConfig,
    settings: ForestSettings | None,
    target: str,
) -> None:
    cars = workspace.cars
    model_folder = workspace.model(target)
    run_metadata = {
        "run": _next_run_version(workspace, target),
        "cars": cars.manifest().get("version"),
        "how": f"{recipe} {settings}",
    }
    if ManifestStore(workspace.spark, model_folder).properties() != run_metadata:
        excluded_table = workspace.report(f"{target}_untrained")
        train_and_save(
            cars.as_published(),
            model_folder,
            target,
            recipe,
            settings,
            excluded_table,
            run_metadata,
        )
    unscored_table = workspace.report(f"{target}_unscored")
    predict_and_store(
        cars.read(),
        model_folder,
        predictions_table(workspace, target),
        CAR_KEY,
        unscored_table,
    )
