"""Queries that validate, transform and load car files, including the end-to-end pipelines."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazelot.models.forest import (
    REMAINING_LIFE,
    PREDICTION_COLUMNS,
    PRICE,
    ForestSettings,
    NoTrainingCarsError,
    load_model_settings,
)
from hazelot.operators import file_checks
from hazelot.operators.manifests import map_to_raw_names, filter_by_suffix
from hazelot.plans import car_files
from hazelot.plans.car_chain import (
    predictions_table,
    run_price_pipeline,
    run_indexed_pipeline,
    transform_new_files,
)
from hazelot.plans.car_reports import BRAND_OVERVIEW, brand_overview, cars_by_file
from hazelot.plans.workspace import Workspace
from hazelot.queries.dataset import (
    land_files_in_batches,
    read_previous_outputs,
    restore_workspace,
    read_table,
)
from hazelot.schemas import CAR_KEY, CARS_SCHEMA
from hazelot.sources.pieces import read_chunks

RUN_TIMESTAMP = datetime(2025, 2, 3, tzinfo=UTC)
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def ingest_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each CSV file against the declared schema and report its status and any rejection reason."""
    files = filter_by_suffix(read_table(spark, data_dir, "car_files"))
    return file_checks.build_ingest_report(
        read_chunks(files), car_files.car_load_rules(), strict
    )


def transform(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Transform the files not processed by an earlier run and return the new output rows."""
    workspace = restore_workspace(spark, data_dir, "cars")
    previous_outputs = read_previous_outputs(spark, data_dir, "cars")
    return car_files.read_transformed_cars(
        map_to_raw_names(
            transform_new_files(workspace, now, previous_outputs).listing()
        )
    )


def loaded_table(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Transform all files, overwrite the car table with the valid ones and return its rows."""
    workspace = restore_workspace(spark, data_dir, "cars")
    workspace.report("load").overwrite(
        car_files.replace_cars(transform_new_files(workspace, now), workspace.cars)
    )
    return workspace.cars.read().select(*CARS_SCHEMA)


def appended_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Seed the car table with the listings, append the plain and gzip files twice and summarize by file."""
    workspace = restore_workspace(spark, data_dir, "cars")
    car_files.import_cars(read_table(spark, data_dir, "car_listings"), workspace.cars)
    workspace.report("load").overwrite(
        car_files.append_raw_cars(workspace.landing, workspace.cars, now)
    )
    car_files.append_raw_cars(workspace.landing, workspace.cars, now)
    return cars_by_file(workspace.cars.read())


def prices_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Run the full price pipeline on the raw files and return the predictions table."""
    workspace = restore_workspace(spark, data_dir, "cars")
    run_price_pipeline(workspace, now)
    return predictions_table(workspace, PRICE).read().drop(*CAR_KEY)


def indexed_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Run the indexed-model pipeline on the raw files and return price and remaining-life predictions per car."""
    workspace = restore_workspace(spark, data_dir, "cars")
    run_indexed_pipeline(workspace, now)
    life_predictions = (
        predictions_table(workspace, REMAINING_LIFE)
        .read()
        .select(*CAR_KEY, PREDICTION_COLUMNS[REMAINING_LIFE])
    )
    return (
        predictions_table(workspace, PRICE)
        .read()
        .join(life_predictions, list(CAR_KEY))
        .drop(*CAR_KEY)
    )


def published_tables(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Summarize the car and prediction catalog tables by brand after each of two runs.

    The first run uses files modified before 2025 and a max tree depth of 7; the second uses all files and depth 12.
    A run with no training data publishes no predictions and contributes no rows.
    """
    workspace = Workspace.scratch(spark, named=["cars", "price_predictions"])
    result_df = spark.createDataFrame(
        [], f"run_no int, {BRAND_OVERVIEW}, max_depth int"
    ).limit(0)
    for run_no, depth in zip(
        land_files_in_batches(workspace, data_dir, "cars", NEW_YEAR), (7, 12)
    ):
        try:
            run_price_pipeline(workspace, now, settings=ForestSettings(max_depth=depth))
        except NoTrainingCarsError:
            continue
        overview = brand_overview(
            workspace.cars.as_published(),
            predictions_table(workspace, PRICE).as_published(),
        )
        saved_depth = load_model_settings(spark, workspace.model(PRICE)).max_depth
        result_df = result_df.union(overview.select(lit(run_no), "*", lit(saved_depth)))
    return result_df
