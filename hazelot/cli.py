"""Command-line interface for the jobs. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazelot.functions.cars import AS_OF_YEAR
from hazelot.functions.dates import get_run_timestamp
from hazelot.models.features import FeatureConfig
from hazelot.models.forest import (
    REMAINING_LIFE,
    PREDICTION_COLUMNS,
    PRICE,
    ForestSettings,
)
from hazelot.operators.file_checks import REPORT_COLUMNS
from hazelot.plans import (
    air_chain,
    air_extract,
    air_files,
    air_load,
    car_chain,
    car_files,
    car_models,
)
from hazelot.plans.feature_store import FeatureStore
from hazelot.plans.file_transform import pending_in_folder
from hazelot.plans.workspace import Workspace
from hazelot.schemas import (
    CAR_KEY,
    CAR_TABLE_SCHEMA,
    READINGS_SCHEMA,
    TRANSFORMED_AIR_FILE_SCHEMA,
    TRANSFORMED_CAR_FILE_SCHEMA,
)
from hazelot.session import build_session
from hazelot.sources.inferred import InferredTable
from hazelot.sources.portal import HttpPortal
from hazelot.sources.tables import FileTable, Table, scan_table
from hazelot.streaming import files

log = logging.getLogger(__name__)


def pending_command(spark: SparkSession, args: Namespace) -> None:
    """Count the CSV files in the landing folder that have not been transformed yet."""
    _publish_report(
        pending_in_folder(spark, args.landing, args.transformed).withColumn(
            "status", lit("pending")
        ),
        args,
    )


def air_extract_command(spark: SparkSession, args: Namespace) -> None:
    """Download the portal's air-quality files that are missing from the landing folder."""
    report_df = air_extract.fetch_and_download(
        _create_index_pages_df(spark, args), _build_portal(args), args.landing
    )
    _log_counts(report_df, "kind", "outcome")


def air_transform_command(spark: SparkSession, args: Namespace) -> None:
    """Clean unprocessed air-quality files in the landing folder."""
    _publish_report(
        air_files.transform_air_files(
            spark, args.landing, args.transformed, strict=args.strict
        ),
        args,
    )


def air_load_command(spark: SparkSession, args: Namespace) -> None:
    """Stage and load transformed files, or a table of raw readings, and materialize the station features."""
    store = FeatureStore(spark, args.store)
    end_time = get_run_timestamp(args.now)
    table = FileTable(
        spark,
        args.table,
        READINGS_SCHEMA if args.readings else TRANSFORMED_AIR_FILE_SCHEMA,
        args.name,
    )
    if args.readings:
        readings_df = scan_table(spark, args.readings)
        _log_counts(
            air_load.load_features(
                readings_df, args.staging, table, store, end_time, args.lookback
            ),
            "outcome",
        )
    else:
        air_load.load_transformed(
            args.transformed, args.staging, table, store, end_time, args.lookback
        )


def air_append_command(spark: SparkSession, args: Namespace) -> None:
    """Append new transformed files to a table with an inferred schema, keeping all columns."""
    table = InferredTable(spark, args.table, args.name)
    air_load.append_inferred(args.transformed, table)
    log.info("columns: %s", table.read().schema.simpleString())


def compact_command(spark: SparkSession, args: Namespace) -> None:
    """Compact an incrementally loaded table into a few files per date."""
    for folder in FileTable(spark, args.table).compact():
        log.info("no longer part of the table: %s", folder)


def air_run_command(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end air-quality pipeline, from portal pages to station features."""
    portal = _build_portal(args)
    workspace = Workspace(spark, args.workspace, {"readings": args.name})
    air_chain.run_air_quality(
        portal.fetch_pages(_create_index_pages_df(spark, args)),
        portal,
        workspace,
        args.now,
        args.lookback,
    )
    _log_counts(workspace.report("download").read(), "outcome")
    _log_counts(workspace.report("transform").read(), "status")


def air_watch_command(spark: SparkSession, args: Namespace) -> None:
    """Append air-quality files to the readings table as they arrive."""
    workspace = Workspace(spark, args.workspace)
    _run_streaming_ingest(files.ingest_air_files, workspace, workspace.readings, args)


def car_transform_command(spark: SparkSession, args: Namespace) -> None:
    """Transform unprocessed car files in the landing folder."""
    _publish_report(
        car_files.transform_car_files(
            spark, args.landing, args.transformed, args.now, strict=args.strict
        ),
        args,
    )


def car_load_command(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the car table with the transformed files that pass validation, or append the new ones."""
    load_fn = (
        car_files.append_transformed_cars if args.append else car_files.replace_cars
    )
    table = FileTable(spark, args.table, CAR_TABLE_SCHEMA, args.name, hidden=CAR_KEY)
    _publish_report(load_fn(args.transformed, table, strict=args.strict), args)
    table.declare()


def car_train_command(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the car table and save it with its label encodings and scaling parameters."""
    feature_config = FeatureConfig(args.indexed, args.as_of)
    excluded_table = args.report and Table(spark, args.report)
    car_models.train_and_save(
        scan_table(spark, args.table),
        args.model,
        args.target,
        feature_config,
        _build_forest_settings(args),
        excluded_table,
    )


def car_predict_command(spark: SparkSession, args: Namespace) -> None:
    """Score the car table with a saved model and overwrite the predictions table."""
    cars_df = scan_table(spark, args.table)
    unscored_table = args.report and Table(spark, args.report)
    car_models.predict_and_store(
        cars_df,
        args.model,
        Table(spark, args.output, args.name),
        args.keep,
        unscored_table,
    )


def car_run_command(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end car pipeline, from raw files to predictions."""
    table_names = {
        "cars": args.name,
        f"{PRICE}_predictions": args.prices_name,
        f"{REMAINING_LIFE}_predictions": args.lives_name,
    }
    workspace = Workspace(spark, args.workspace, table_names)
    run_pipeline = (
        car_chain.run_indexed_pipeline if args.indexed else car_chain.run_price_pipeline
    )
    run_pipeline(workspace, args.now, args.as_of, _build_forest_settings(args))
    _log_counts(workspace.report("transform").read(), "status")


def car_watch_command(spark: SparkSession, args: Namespace) -> None:
    """Append transformed car rows to a table as their files arrive."""
    workspace = Workspace(spark, args.workspace)
    _run_streaming_ingest(
        files.ingest_car_files,
        workspace,
        workspace.file_table("transformed_cars", TRANSFORMED_CAR_FILE_SCHEMA),
        args,
    )


OPTIONS = {
    "--page": {
        "required": True,
        "action": "append",
        "help": "address of an index page; may be repeated",
    },
    "--allow": {
        "action": "append",
        "default": [],
        "choices": ["http", "file"],
        "help": "a scheme beside https",
    },
    "--landing": {"required": True, "help": "folder of raw files"},
    "--transformed": {"required": True, "help": "folder of transformed files"},
    "--staging": {
        "required": True,
        "help": "storage address at which files are staged",
    },
    "--readings": {"required": True, "help": "table of raw readings"},
    "--table": {"required": True, "help": "the readings table or the car table"},
    "--store": {"required": True, "help": "folder of the feature store"},
    "--model": {"required": True, "help": "folder of the model"},
    "--output": {"required": True, "help": "table of predictions"},
    "--workspace": {
        "required": True,
        "help": "folder that holds all of the job's folders and tables",
    },
    "--name": {"help": "name under which SQL users find the table in Spark's catalog"},
    "--prices-name": {"help": "the same for the price predictions"},
    "--lives-name": {"help": "the same for the predictions of remaining life"},
    "--trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "trees in the forest",
    },
    "--depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "depth limit of the trees, at most 30",
    },
    "--seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "seed of the forest's random choices",
    },
    "--report": {"help": "table to replace with the report on files or cars"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's clock, UTC unless it has an offset",
    },
    "--lookback": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": timedelta(0),
        "help": "hours before the last end time from which to materialize again",
    },
    "--as-of": {
        "type": int,
        "default": AS_OF_YEAR,
        "help": "year from which car ages are counted",
    },
    "--target": {
        "choices": list(PREDICTION_COLUMNS),
        "default": PRICE,
        "help": "what the model predicts",
    },
    "--keep": {
        "action": "append",
        "default": [],
        "help": "a column to carry over, such as an id",
    },
    "--every": {
        "type": float,
        "help": "seconds between triggers; without it, trigger once",
    },
    "--indexed": {
        "action": "store_true",
        "help": "use the model variant that tolerates unseen labels",
    },
    "--append": {
        "action": "store_true",
        "help": "append new files instead of replacing the table",
    },
    "--strict": {"action": "store_true", "help": "stop if any file fails"},
}

COMMANDS = {
    "pending": (pending_command, "--landing --transformed --report"),
    "air-extract": (air_extract_command, "--page --landing --allow"),
    "air-transform": (
        air_transform_command,
        "--landing --transformed --strict --report",
    ),
    "air-load": (
        air_load_command,
        "--transformed|--readings --staging --table --name --store --now --lookback",
    ),
    "air-append": (air_append_command, "--transformed --table --name"),
    "air-run": (air_run_command, "--page --workspace --name --allow --now --lookback"),
    "air-watch": (air_watch_command, "--workspace --every"),
    "car-transform": (
        car_transform_command,
        "--landing --transformed --now --strict --report",
    ),
    "car-load": (
        car_load_command,
        "--transformed --table --name --append --strict --report",
    ),
    "car-train": (
        car_train_command,
        "--table --model --target --indexed --as-of --trees --depth --seed --report",
    ),
    "car-predict": (
        car_predict_command,
        "--table --model --output --name --keep --report",
    ),
    "car-run": (
        car_run_command,
        "--workspace --name --prices-name --lives-name --indexed --now --as-of --trees --depth --seed",
    ),
    "car-watch": (car_watch_command, "--workspace --every"),
    "compact": (compact_command, "--table"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments and set ``run`` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(
        prog="hazelot", description="Air-quality and used-car jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for choice in option.split("|"):
                    exclusive_group.add_argument(choice, help=OPTIONS[choice]["help"])
            else:
                subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, configure logging and run the selected subcommand."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazelot").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_portal(args: Namespace) -> HttpPortal:
    return HttpPortal(schemes=["https", *args.allow])


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(trees=args.trees, max_depth=args.depth, seed=args.seed)


def _create_index_pages_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(args.page)), "page_id bigint, url string"
    )


def _run_streaming_ingest(
    ingest_fn: files.IngestFn, workspace: Workspace, table: FileTable, args: Namespace
) -> None:
    report_table = workspace.file_table("ingested_files", REPORT_COLUMNS)
    trigger = partial(
        ingest_fn,
        workspace.landing,
        table,
        report_table,
        f"{workspace.root}/checkpoint",
    )
    if args.every is None:
        trigger()
    else:
        files.run_polling_loop(trigger, args.every)
    _log_counts(report_table.read(), "status")


def _publish_report(report_df: DataFrame, args: Namespace) -> None:
    if args.report:
        Table(report_df.sparkSession, args.report).overwrite(report_df)
    _log_counts(report_df, "status")


def _log_counts(report_df: DataFrame, *group_cols: str) -> None:
    for *group_values, count in (
        report_df.groupBy(*group_cols).count().orderBy(*group_cols).collect()
    ):
        log.info("%s: %d", " ".join(group_values), count)
