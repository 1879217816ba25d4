"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest
from hazelot.plans.car_files import car_load_rules, read_transformed_cars
from hazelot.queries import air_features, air_readings, car_features
from hazelot.queries.dataset import read_table
from hazelot.session import session_settings
from hazelot.sources.csv_files import read_csv_typed
from hazelot.sources.landing import list_files
from tests.support import get_physical_plan

# The JVM interprets, rather than JIT-compiles, any method with more bytecode than this.
MAX_COMPILED_METHOD_BYTES = 8000

REPORTS = [
    air_readings.station_directory,
    air_readings.daily_station_summary,
    air_readings.monthly_category_share,
    air_readings.worst_stations,
    air_readings.station_gaps,
    air_readings.very_high_episodes,
    air_readings.quality_profile,
    air_readings.value_quantiles,
    air_readings.daily_coverage,
    air_features.feature_view,
    air_features.replayed_runs,
    air_features.late_readings,
    air_features.features_as_of,
]


@pytest.mark.parametrize(
    "query", [air_readings.cleaned_readings, car_features.derived_features]
)
def test_cleaning_avoids_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize("query", REPORTS)
def test_readings_are_aggregated_before_first_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    scans = list(re.finditer(r"FileScan parquet \[[^\]]*date#", plan))
    assert scans
    for scan in scans:
        assert (
            "Aggregate" in plan[plan.rindex("Exchange", 0, scan.start()) : scan.start()]
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(air_readings.worst_stations(spark, sample_dir))
    assert "GreaterThanOrEqual(pm25_color_id,4)" in plan
    assert (
        "ReadSchema: struct<station_id:string,date:string,time:string,pm25_color_id:bigint>"
        in plan
    )
    assert "WindowGroupLimit" in plan


def test_as_of_join_scans_readings_once(spark, sample_dir):
    features_df = air_features.features_as_of(spark, sample_dir)
    features_df.collect()
    assert (
        get_physical_plan(features_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [reading_id")
        == 1
    )
