"""Read tables from a dataset folder."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelot.operators.tuning import repartition_if_small
from hazelot.plans.workspace import Workspace
from hazelot.sources.landing import restore_folder

# Maps each dataset to the archive table that stores its landing files.
ARCHIVES = {"pm25": "pm25_files", "cars": "car_files"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_previous_outputs(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    """List the files that earlier runs wrote to a dataset's output folder."""
    return read_table(spark, data_dir, "transformed_files").filter(
        col("dataset") == dataset
    )


def restore_workspace(spark: SparkSession, data_dir: str, dataset: str) -> Workspace:
    """Create a workspace and restore its landing folder from the dataset's archive table."""
    workspace = Workspace.scratch(spark)
    _restore_landing_folder(read_table(spark, data_dir, ARCHIVES[dataset]), workspace)
    return workspace


def land_files_in_batches(
    workspace: Workspace, data_dir: str, dataset: str, cutoff: datetime
) -> Iterator[int]:
    """Land the files modified before ``cutoff``, then the rest, yielding the batch number (1, 2) after each."""
    archive = read_table(workspace.spark, data_dir, ARCHIVES[dataset])
    is_before_cutoff = col("modified_at") < cutoff
    for batch_number, batch_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff), 1
    ):
        _restore_landing_folder(archive.filter(batch_filter), workspace)
        yield batch_number


def _restore_landing_folder(archive: DataFrame, workspace: Workspace) -> None:
    rejected_files = restore_folder(repartition_if_small(archive), workspace.landing)
    if not rejected_files.isEmpty():
        workspace.report("restore").overwrite(rejected_files)
