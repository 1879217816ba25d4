"""Boundary tests for reports, using small sets of readings with hand-computed expected results."""

from hazelot.plans import air_reports, run_history
from tests.awkward_data import READING_SCHEMA
from tests.support import create_df, collect_sorted_rows, utc


def make_reading(station_id, event_time, color=5, value=100.0, arrived="2024-01-01"):
    return (
        "a.csv",
        utc(arrived),
        station_id,
        *[None] * 7,
        *event_time.split(),
        color,
        1,
        value,
    )


def readings(spark, *rows):
    return create_df(
        spark,
        READING_SCHEMA,
        [(reading_id, *row) for reading_id, row in enumerate(rows, 1)],
    )


def test_station_gaps_reports_only_gaps_over_one_hour(spark):
    times = [
        "2024-01-01 22:00",
        "2024-01-01 23:00",
        "2024-01-02 00:01",
        "2024-01-02 00:01",
        "2024-01-04 00:01",
    ]
    readings_df = readings(
        spark,
        *(make_reading("s", time) for time in times),
        make_reading("other", "2024-01-03 00:00"),
    )
    assert collect_sorted_rows(
        air_reports.station_gaps(readings_df),
        "station_id",
        "last_before",
        "first_after",
        "gap_minutes",
    ) == [
        ("s", utc(times[1]), utc(times[2]), 61),
        ("s", utc(times[2]), utc(times[4]), 2880),
    ]


def test_episode_spans_midnight_and_ends_when_hourly_category_changes(spark):
    readings_df = readings(
        spark,
        make_reading("s", "2024-01-31 23:59", color=4, value=90.0),
        make_reading("s", "2024-02-01 00:00", color=None, value=float("inf")),
        make_reading("s", "2024-02-01 00:30", value=95.0),
        make_reading("s", "2024-02-01 01:00", color=3, value=999.0),
        make_reading("s", "2024-02-01 02:00", value=None),
    )
    assert collect_sorted_rows(
        air_reports.very_high_episodes(readings_df),
        "first_hour",
        "last_hour",
        "hours",
        "peak_value",
    ) == [
        (utc("2024-01-31 23:00"), utc("2024-02-01 00:00"), 2, 95.0),
        (utc("2024-02-01 02:00"), utc("2024-02-01 02:00"), 1, None),
    ]


def test_worst_stations_counts_distinct_hours_and_breaks_ties_by_station_id(spark):
    times_by_station = {
        "c": ["01:00", "02:00"],
        "b": ["01:00", "01:30", "01:59"],
        "a": ["05:00"],
    }
    january_rows = [
        make_reading(station_id, f"2024-01-31 {time}")
        for station_id, times in times_by_station.items()
        for time in times
    ]
    readings_df = readings(
        spark,
        *january_rows,
        make_reading("b", "2024-01-31 03:00", color=3),
        make_reading("b", "2024-02-01 00:00"),
    )
    expected = [(2024, 1, 1, "c", 2), (2024, 1, 2, "a", 1), (2024, 2, 1, "b", 1)]
    assert (
        collect_sorted_rows(air_reports.worst_stations(readings_df, top=2)) == expected
    )


def test_run_skips_arrivals_after_window_end_and_events_before_window_start(spark):
    end_times = [utc(f"2024-01-0{day}") for day in (2, 3, 4)]
    runs_df = create_df(
        spark, "run_id bigint, end_ts timestamp", list(enumerate(end_times, 1))
    )
    readings_df = readings(
        spark,
        make_reading("punctual", "2024-01-02 00:00", arrived="2024-01-02 00:00"),
        make_reading("on the bound", "2024-01-02 00:00", arrived="2024-01-02 00:00:01"),
        make_reading("missed", "2024-01-01 23:00", arrived="2024-01-02 01:00"),
        make_reading("punctual", "2024-01-03 00:01", arrived="2024-01-03 01:00"),
    )
    assert collect_sorted_rows(
        run_history.replay_runs(readings_df, runs_df),
        "run_id",
        "station_id",
        "reading_id",
    ) == [
        (1, "punctual", 1),
        (2, "on the bound", 2),
        (2, "punctual", 1),
        (3, "on the bound", 2),
        (3, "punctual", 4),
    ]
    late_summary_df = run_history.summarize_late_readings(readings_df, runs_df).drop(
        "end_ts"
    )
    assert collect_sorted_rows(late_summary_df) == [
        (1, 3, 2, 2, 7200),
        (2, 0, 0, 0, None),
        (3, 1, 0, 0, None),
    ]
