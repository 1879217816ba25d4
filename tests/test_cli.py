"""End-to-end tests for the CLI commands, from raw files to tables."""

import logging

import pytest

from hazelot.cli import main
from hazelot.models.forest import load_model, load_model_settings
from hazelot.plans.workspace import Workspace
from hazelot.sources.tables import scan_table
from tests.awkward_data import AIR_FILES, CAR_FILES
from tests.support import write_files, list_file_names, collect_sorted_rows


def run(command):
    main(command.split())


def test_air_commands(spark, workspace, caplog):
    caplog.set_level(logging.INFO, "hazelot")
    root = workspace.root
    dir_args = f"--landing {workspace.landing} --transformed {workspace.transformed}"
    site_dir = write_files(
        f"{root}/site", {"index": "<a href=plain.csv><a href=empty.csv>", **AIR_FILES}
    )
    run(
        f"air-extract --page file://{site_dir}/index --allow file --landing {workspace.landing}"
    )
    run(f"air-transform {dir_args} --report {root}/report")
    assert collect_sorted_rows(scan_table(spark, f"{root}/report"), "status") == [
        ("ok",),
        ("unreadable",),
    ]
    run(f"pending {dir_args}")
    assert caplog.messages[-1] == "pending: 1"
    run(
        f"air-run --page file://{site_dir}/index --allow file --workspace {root} --now 2024-03-01"
    )
    run(f"air-watch --workspace {root}")
    assert workspace.readings.read().count() == 1
    assert collect_sorted_rows(
        workspace.features.read("pm25_features"), "station_id", "pm25_category"
    ) == [("s1", "Moderate")]


def test_individual_steps_produce_same_features_as_full_pipeline(spark, tmp_path):
    links = "".join(f'<a href="{name}">' for name in AIR_FILES)
    source_args = f"--page file://{write_files(tmp_path / 'site', {'index': links, **AIR_FILES})}/index --allow file"
    full_workspace = Workspace(spark, f"{tmp_path}/whole")
    step_workspace = Workspace(spark, f"{tmp_path}/steps")
    run(
        f"air-run {source_args} --workspace {full_workspace.root} --name whole_readings --now 2024-03-01"
    )
    run(f"air-extract {source_args} --landing {step_workspace.landing}")
    run(
        f"air-transform --landing {step_workspace.landing} --transformed {step_workspace.transformed}"
    )
    table_arg = f"--table {step_workspace.readings.path}"
    output_args = f"--staging {step_workspace.staging} {table_arg} --name step_readings --store {step_workspace.features.path}"
    run(
        f"air-load --transformed {step_workspace.transformed} {output_args} --now 2024-03-01"
    )
    run(f"compact {table_arg}")
    run(
        f"air-append --transformed {step_workspace.transformed} --table {step_workspace.root}/tables/inferred_readings --name inferred"
    )
    assert (
        collect_sorted_rows(step_workspace.features.read("pm25_features"))
        == collect_sorted_rows(full_workspace.features.read("pm25_features"))
        != []
    )
    assert collect_sorted_rows(spark.table("step_readings")) == collect_sorted_rows(
        spark.table("whole_readings")
    )
    assert (
        step_workspace.inferred_readings.read().count()
        == spark.table("step_readings").count()
    )
    assert (
        spark.table("inferred").dtypes == step_workspace.inferred_readings.read().dtypes
    )


def test_air_load_accepts_readings_table(workspace, awkward_dir):
    output_args = f"--staging {workspace.staging} --table {workspace.root}/readings --store {workspace.features.path}"
    run(
        f"air-load --readings {awkward_dir}/pm25_readings.parquet {output_args} --now 2024-03-01T07:00+07:00 --lookback 6"
    )
    assert (
        workspace.features.end_time("pm25_features").isoformat()
        == "2024-03-01T00:00:00+00:00"
    )


def test_car_commands(spark, workspace):
    root = workspace.root
    table_arg = f"--table {workspace.cars.path}"
    write_files(workspace.landing, {"plain.csv": CAR_FILES["plain.csv"]})
    run(
        f"car-transform --landing {workspace.landing} --transformed {workspace.transformed} --strict"
    )
    run(f"car-load --transformed {workspace.transformed} {table_arg} --name cars")
    run(
        f"car-train --table cars --model {root}/life --target remaining_useful_life --indexed --as-of 2030 --depth 6"
    )
    assert load_model_settings(spark, f"{root}/life").max_depth == 6
    run(
        f"car-predict {table_arg} --model {root}/life --output {root}/lives --keep file_name"
    )
    assert max(
        collect_sorted_rows(scan_table(spark, f"{root}/lives"), "predicted_car_age")
    )[0] == pytest.approx(15, abs=1)
    run(
        f"car-run --workspace {root} --name cars --prices-name prices --trees 5 --depth 3 --seed 1"
    )
    assert load_model(spark, workspace.model("price")).forest.getNumTrees == 5
    assert (
        spark.sql("SELECT predicted_price FROM prices").count()
        == spark.table("cars").count()
    )
    run(f"car-watch --workspace {root}")
    assert list_file_names(f"{root}/tables") == [
        "cars",
        "ingested_files",
        "price_predictions",
        "transformed_cars",
    ]
