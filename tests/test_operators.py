"""Tests for DataFrame operators, including code paths used only for large inputs."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from hazelot.operators import columns, encoding, ranking, scaling, tuning
from hazelot.operators.latest import join_as_of, latest_per_entity
from hazelot.plans.air_readings import clean_readings
from hazelot.session import session_settings
from tests.support import create_df, get_physical_plan, collect_sorted_rows, utc


def test_column_names_are_normalized_unless_they_collide(spark):
    cars_df = create_df(spark, "Doors bigint, PRICE bigint", [])
    renamed_df = columns.rename_columns(
        columns.lowercase_columns(cars_df), {"doors": "car_doors", "absent": "x"}
    )
    assert renamed_df.columns == ["car_doors", "price"]
    with pytest.raises(ValueError, match="coincide: price"):
        columns.lowercase_columns(cars_df.toDF("Price", "PRICE"))


def test_batch_without_color_column_gets_null_category(spark):
    with_color_df = create_df(
        spark, "pm25_color_id bigint, date string", [(None, "2024-1-1"), (1, "soon")]
    )
    without_color_df = create_df(spark, "date string", [("2024-1-2",)])
    cleaned_df = columns.union_batches(
        map(clean_readings, [with_color_df, without_color_df])
    )
    assert collect_sorted_rows(cleaned_df, "day", "pm25_category") == [
        (1, "Very High"),
        (2, None),
    ]


def test_conform_schema_casts_without_truncating(spark):
    def conform(*data):
        raw_df = create_df(spark, "b string, a double, c int", data)
        return collect_sorted_rows(
            columns.conform_schema(raw_df, {"a": "bigint", "b": "bigint"})
        )

    assert conform(("4.0", 3.0, 0), (None, None, 0)) == [(None, None), (3, 4)]
    for row, message in [
        (("4", 3.7, 0), "a is not a bigint: 3.7"),
        (("four", 3.0, 0), "b is not a bigint: four"),
    ]:
        with pytest.raises(Exception, match=message):
            conform(row)
    with pytest.raises(ValueError, match="missing columns: price"):
        columns.conform_schema(spark.range(1), {"price": "bigint"})


def test_latest_per_entity_takes_all_columns_from_latest_row(spark):
    data = [("a", 1, 9), ("a", 2, None), ("a", None, 7), (None, 1, 1)]
    history_df = create_df(spark, "key string, time bigint, x bigint", data)
    assert collect_sorted_rows(
        latest_per_entity(history_df, ["key"], ["time"], n=F.count("*"))
    ) == [(None, 1, 1, 1), ("a", 2, None, 3)]


def test_as_of_join_matches_brute_force_lookup(spark):
    rng, start = random.Random(1), utc("1969-12-25")
    keys = ["hot"] * 6 + ["a", "b", None]
    history = [
        (rng.choice(keys), start + timedelta(hours=rng.randrange(400)), n)
        for n in range(150)
    ]
    timestamps = [
        start + timedelta(hours=rng.randrange(-20, 900) / 2) for _ in range(500)
    ]
    requests = [(rng.choice([*keys, "new"]), timestamp) for timestamp in timestamps]

    def lookup_as_of(key, as_of):
        return max(
            (row[1:] for row in history if key and row[0] == key and row[1] <= as_of),
            default=(None, None),
        )

    joined_df = join_as_of(
        create_df(spark, "key string, at timestamp", requests),
        create_df(spark, "key string, time timestamp, n bigint", history),
        ["key"],
        "at",
        ["time", "n"],
    )
    expected_df = create_df(
        spark,
        "key string, at timestamp, time timestamp, n bigint",
        [(*r, *lookup_as_of(*r)) for r in requests],
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_as_of_join_spreads_skewed_requests_across_partitions(spark):
    history_df = create_df(
        spark, "key string, time timestamp", [("hot", utc("2024-01-01"))]
    )
    requests_df = spark.range(4000).withColumns(
        {"key": lit("hot"), "at": lit(utc("2024-01-02"))}
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_as_of(
            requests_df, history_df, ["key"], "at", ["time"]
        ).dropna()
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_median_is_exact(spark):
    rng = random.Random(2)
    population = [
        centre + offset**3 for centre in (0, -1, 10**12) for offset in range(-40, 40)
    ]
    groups = {size: rng.choices(population, k=size) for size in range(1, 40)}
    values_df = create_df(
        spark, "g bigint, x bigint", [(g, x) for g, xs in groups.items() for x in xs]
    )
    medians_df = ranking.exact_median(
        values_df.groupBy("g", "x").count(), "g", "x", "count"
    )
    assert collect_sorted_rows(medians_df) == [
        (g, statistics.median(xs)) for g, xs in groups.items()
    ]


@pytest.fixture(params=["small", "too large for one task or a broadcast"])
def is_small(request, monkeypatch):
    if request.param != "small":
        monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 0)
        monkeypatch.setattr(tuning, "BROADCAST_BYTES", 0)
    return request.param == "small"


def test_label_encoding_uses_code_point_order_and_round_trips(spark, is_small):
    labels = [
        "",
        "B",
        "a",
        "b",
        *sorted(f"m{n}" for n in range(500)),
        "\uffee",
        "\U0001f600",
    ]
    data = [(label, "x") for label in [None, *labels[::-1], "a"]]
    cars_df = create_df(spark, "brand string, fuel string", data).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        vocabulary = encoding.fit_vocabulary(cars_df, ["brand", "fuel"])
    decoded_df = encoding.label_decode(
        encoding.label_encode(cars_df, vocabulary), vocabulary, ["brand"]
    )
    expected = [
        (None, None, None, 0),
        *((label, code, label, 0) for code, label in enumerate(labels)),
    ]
    assert (
        collect_sorted_rows(
            decoded_df.select(
                "brand", "brand_code", "brand_name", "fuel_code"
            ).distinct()
        )
        == expected
    )
    assert ("Broadcast" in get_physical_plan(decoded_df)) == is_small


def test_unseen_labels_raise_or_map_to_extra_code(spark, is_small):
    train_df, new_df = (
        create_df(spark, "brand string", [(label,) for label in labels])
        for labels in ("cbba", ["b", "z", None])
    )
    vocabulary = encoding.fit_frequency_vocabulary(train_df, ["brand"])
    assert collect_sorted_rows(vocabulary.codes, "code", "label", "rows") == [
        (0, "b", 2),
        (1, "a", 1),
        (2, "c", 1),
        (3, None, 0),
    ]
    assert collect_sorted_rows(encoding.label_encode(new_df, vocabulary, "extra")) == [
        (None, 3),
        ("b", 0),
        ("z", 3),
    ]
    with pytest.raises(Exception, match="unseen brand: z"):
        encoding.label_encode(new_df, vocabulary).collect()


def test_scaling_uses_population_stddev(spark):
    values_df = create_df(
        spark, "x bigint, constant double", [(1, 0.1), (2, 0.1), (3, 0.1)]
    )
    scaled = collect_sorted_rows(
        scaling.standardize(values_df, scaling.fit_scaler(values_df, ["x", "constant"]))
    )
    assert scaled == [(pytest.approx(x, abs=1e-6), 0) for x in (-1.224745, 0, 1.224745)]
