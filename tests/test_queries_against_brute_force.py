"""Compare page, file and approximate queries against plain Python reference results."""

import math
from collections import defaultdict

import pytest

from hazelot.plans.air_reports import VALUE_QUANTILES
from hazelot.plans.car_reports import PRICE_QUANTILES
from hazelot.queries import air_features, air_readings, car_features, landing
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    read_table_rows,
    collect_sorted_rows,
)


def assert_quantile_ranks(
    result_rows, source_rows, group_keys, value_col, count_col, quantiles
):
    groups = defaultdict(list)
    for row in source_rows:
        groups[tuple(row[key] for key in group_keys)].append(row[value_col])
    assert len(result_rows) == len(groups)
    for row in result_rows:
        values = sorted(groups[tuple(row[key] for key in group_keys)])
        assert row[count_col] == len(values)
        for name, quantile in quantiles.items():
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    valid_filter = "station_id IS NOT NULL AND isfinite(pm25_value) AND pm25_value >= 0"
    source_rows = run_sql(
        data_dir,
        f"SELECT * FROM ({air_readings.DATED_READINGS_SQL}) WHERE {valid_filter}",
    )
    result_rows = rows(air_readings.value_quantiles(spark, data_dir))
    group_keys = ["station_id", "year", "month"]
    assert_quantile_ranks(
        result_rows, source_rows, group_keys, "pm25_value", "measured", VALUE_QUANTILES
    )


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    source_rows = [
        car
        for car in read_table_rows(data_dir, "car_listings")
        if car["price"] is not None
    ]
    result_rows = rows(car_features.price_quantiles(spark, data_dir))
    assert_quantile_ranks(
        result_rows,
        source_rows,
        ["brand", "model", "year"],
        "price",
        "cars",
        PRICE_QUANTILES,
    )


def test_daily_coverage_approximates_exact_counts(spark, data_dir):
    counts_sql = (
        "count(*) AS rows_total, count(DISTINCT station_id) AS stations,"
        " count(DISTINCT (station_id, event_ts)) AS station_times"
    )
    exact = run_sql(
        data_dir,
        f"SELECT date, {counts_sql} FROM ({air_readings.FEATURE_ROWS_SQL}) GROUP BY date",
    )
    estimated = {
        row["date"]: row for row in rows(air_readings.daily_coverage(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for day in exact:
        assert estimated[day["date"]]["rows_total"] == day["rows_total"]
        for name in ("stations", "station_times"):
            assert abs(estimated[day["date"]][name] - day[name]) <= max(
                2, 0.05 * day[name]
            )


def test_compaction_preserves_readings_and_writes_one_file_per_day(spark, data_dir):
    report_df = air_features.compacted_days(spark, data_dir)
    assert_same_rows(
        report_df.drop("files_before", "files_after"),
        run_sql(data_dir, air_features.COMPACTED_DAYS_SQL),
    )
    assert all(
        before >= after == 1
        for before, after in collect_sorted_rows(
            report_df, "files_before", "files_after"
        )
    )
