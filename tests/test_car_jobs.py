"""Tests for the car jobs' outputs and their rerun and restart behavior."""

import math

import pytest

from hazelot.models.forest import REMAINING_LIFE, PRICE, ForestSettings
from hazelot.operators.file_checks import FileValidationError
from hazelot.plans import car_chain, car_files
from hazelot.sources.tables import ManifestStore
from tests.awkward_data import CAR_FILES, CAR_HEADER
from tests.support import (
    simulate_crash,
    create_df,
    write_files,
    read_output_texts,
    collect_sorted_rows,
    utc,
)

MONDAY = utc("2025-02-03")
TUESDAY = utc("2025-02-04")
SMALL_FOREST = ForestSettings(trees=3, max_depth=3)
TRANSFORMED_HEADER = f"{CAR_HEADER},price_per_mile,event_timestamp"


def transformed(brand, timestamp="2025-02-03 00:00:00"):
    return f"{TRANSFORMED_HEADER}\n{brand},m,2020,1.5,Petrol,Manual,0,4.0,1,900,inf,{timestamp}\n"


def test_transform_preserves_extra_columns_and_derives_only_from_available_columns(
    spark, workspace
):
    files = {
        "a.csv": 'Price,"Paint, Trim",MILEAGE,Doors\n5,red,0,4\n1,"a,b",8\n',
        "b.csv": "Price\nask\n",
    }
    write_files(workspace.landing, files)
    car_files.transform_car_files(
        spark, workspace.landing, workspace.transformed, MONDAY
    )
    assert read_output_texts(workspace.transformed) == {
        "transformed_a.csv": (
            'price,"paint, trim",mileage,car_doors,price_per_mile,event_timestamp\n'
            "5,red,0,4,Infinity,2025-02-03 00:00:00Z\n"
            '1,"a,b",8,,0.125,2025-02-03 00:00:00Z\n'
        ),
        "transformed_b.csv": "price,event_timestamp\nask,2025-02-03 00:00:00Z\n",
    }


def test_replace_cars_loads_all_valid_files_or_leaves_table_unchanged(spark, workspace):
    table = workspace.cars
    schema = (
        "Brand string, Model string, Year int, Engine_Size double, Fuel_Type string, Transmission string,"
        " Mileage bigint, Doors double, Owner_Count string, Price bigint"
    )
    car_files.import_cars(
        create_df(spark, schema, [("old", "m", 2020, 1.0, "f", "t", 0, 4.0, "1", 0)]),
        table,
        TUESDAY,
    )
    assert car_files.replace_cars(workspace.transformed, table).count() == 0

    files = {
        "a": transformed("a"),
        "b": transformed("b"),
        "c": transformed("c", "yesterday"),
        "d": f"{CAR_HEADER}\n",
    }
    write_files(
        workspace.transformed,
        {f"transformed_{name}.csv": text for name, text in files.items()},
    )
    with pytest.raises(FileValidationError):
        car_files.replace_cars(workspace.transformed, table, strict=True)
    columns = ["brand", "car_doors", "price_per_mile", "event_timestamp"]
    assert collect_sorted_rows(table.read(), *columns) == [("old", 4, None, TUESDAY)]

    report_df = car_files.replace_cars(workspace.transformed, table)
    statuses = dict(collect_sorted_rows(report_df, "file_name", "status"))
    assert statuses == {
        "a.csv": "ok",
        "b.csv": "ok",
        "c.csv": "bad_timestamp",
        "d.csv": "missing_column",
    }
    assert collect_sorted_rows(table.read(), *columns) == [
        (brand, 4, math.inf, MONDAY) for brand in "ab"
    ]


def test_restart_skips_completed_steps_and_rerun_repeats_them(
    spark, workspace, monkeypatch
):
    predictions = car_chain.predictions_table(workspace, PRICE)

    def get_versions():
        outputs = (
            workspace.cars,
            ManifestStore(spark, workspace.model(PRICE)),
            predictions,
        )
        return [output.manifest().get("version", 0) for output in outputs]

    write_files(
        workspace.landing,
        {name: CAR_FILES[name] for name in ("plain.csv", "_zero.csv")},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(car_chain, "predict_and_store", simulate_crash)
        car_chain.run_price_pipeline(workspace, MONDAY, settings=SMALL_FOREST)
    assert get_versions() == [1, 1, 0]
    car_chain.run_price_pipeline(workspace, MONDAY, settings=SMALL_FOREST)
    assert get_versions() == [1, 1, 1]
    assert (
        collect_sorted_rows(
            workspace.report("price_unscored").read(), "file_name", "reason"
        )
        == [("_zero.csv", "incomplete")] * 3
    )

    write_files(workspace.landing, {"new.csv": CAR_FILES["done.csv"]})
    car_chain.run_price_pipeline(workspace, TUESDAY, settings=SMALL_FOREST)
    assert (get_versions(), predictions.read().count()) == ([2, 2, 2], 53)
    file_timestamps = collect_sorted_rows(
        workspace.cars.read().select("file_name", "event_timestamp").distinct()
    )
    assert file_timestamps == [
        ("_zero.csv", MONDAY),
        ("new.csv", TUESDAY),
        ("plain.csv", MONDAY),
    ]


def test_indexed_pipeline_appends_each_file_once(workspace):
    for now, file_name, expected_count in [
        (MONDAY, "plain.csv", 52),
        (TUESDAY, "_zero.csv", 53),
    ]:
        write_files(workspace.landing, {file_name: CAR_FILES[file_name]})
        car_chain.run_indexed_pipeline(workspace, now, settings=SMALL_FOREST)
        for target in (PRICE, REMAINING_LIFE):
            assert (
                car_chain.predictions_table(workspace, target).read().count()
                == expected_count
            )
