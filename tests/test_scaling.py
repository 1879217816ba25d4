"""Tests for optimizations that limit runtime, shuffles and memory at scale. The edge-case files are synthetic."""

import random
import re
import time
from datetime import date
from functools import partial
from itertools import product

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, spark_partition_id

from hazelot.functions import csv_text
from hazelot.functions.numbers import parse_whole
from hazelot.models import evaluation, forest
from hazelot.models.features import (
    FEATURES,
    INDEXED_FEATURE_CONFIG,
    DEFAULT_FEATURE_CONFIG,
    FeatureEncoder,
    filter_accepted,
    assemble_features,
)
from hazelot.operators import latest
from hazelot.operators.tuning import repartition_if_small
from hazelot.plans import air_reports, feature_store
from hazelot.plans.car_files import append_raw_cars
from hazelot.queries import car_files, car_models
from hazelot.queries.dataset import land_files_in_batches, read_table
from hazelot.session import materialize, session_settings
from hazelot.sources import csv_files, landing, tables
from hazelot.sources.inferred import InferredTable
from hazelot.sources.pieces import read_parsed_chunks
from tests.support import (
    evaluate_column_function,
    create_df,
    write_files,
    get_physical_plan,
    collect_sorted_rows,
    utc,
)


def test_only_irregular_files_fall_back_to_regex_parsing(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_split = csv_files.split_records
    monkeypatch.setattr(
        csv_files,
        "split_records",
        lambda *args, **kwargs: captured_dfs.append(args[0])
        or original_split(*args, **kwargs),
    )
    files = {
        "regular": '"a","b"\n"x,""\r\n",1\n"",\n,2\n',
        "short": "a,b\ny\n",
        "reordered": "b,a\n3,z\n",
    }
    result_df = csv_files.read_csv_typed(
        landing.list_files(spark, write_files(tmp_path, files)),
        {"a": "string", "b": "bigint"},
    )
    assert collect_sorted_rows(result_df, "a", "b") == [
        (None, 2),
        ("", None),
        ('x,"\r\n', 1),
        ("y", None),
        ("z", 3),
    ]
    assert collect_sorted_rows(
        captured_dfs[0].filter("text IS NOT NULL"), "file_name"
    ) == [("reordered",), ("short",)]


def test_csv_fast_path_matches_regex_parsing(spark, tmp_path):
    fields = [
        "",
        '""',
        "x",
        "NA",
        " ",
        '"x""y"',
        '"\r\n"',
        '",\n"',
        '""""',
        "ก",
        "\ufeff",
        'x"y',
        '"x"y',
        "\r",
        "\0",
    ]
    sample, files = random.Random(1).choices, {}
    for file_index in range(400):
        records = [
            ",".join(sample(fields, k=num_fields))
            for num_fields in sample([1, 2, 3], [1, 20, 1], k=file_index % 4)
        ]
        files[f"{file_index}.csv"] = "\n".join(["a,b", *records, ""]).encode()
    files_df = landing.list_files(spark, write_files(tmp_path, files))
    schema = {"a": "string", "b": "string"}
    archive_df = create_df(spark, "file_name string, content binary", files.items())
    assert (
        read_parsed_chunks(files_df, list(schema)).filter("fields IS NOT NULL").count()
        > 100
    )
    assert collect_sorted_rows(
        csv_files.read_csv_typed(files_df, schema)
    ) == collect_sorted_rows(csv_files.read_csv_typed(archive_df, schema))


def test_unquoted_records_skip_field_regex(spark, monkeypatch):
    monkeypatch.setattr(F, "regexp_extract_all", lambda *_: array(lit("by pattern")))
    unquoted_records = [
        "".join(chars)
        for length in range(5)
        for chars in product(",x \r\n\0ก", repeat=length)
    ]
    actual = evaluate_column_function(
        spark,
        csv_text.split_and_unquote_fields,
        "string",
        [*unquoted_records, '"a,b",c', 'a"b,c', None],
    )
    assert actual == [
        *(record.split(",") for record in unquoted_records),
        ["by pattern"],
        ["by pattern"],
        None,
    ]


def test_only_rows_with_nonstandard_integers_use_fallback_parser(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(
        "hazelot.plans.car_files.parse_whole", lambda text: -parse_whole(text)
    )
    header = "brand,model,year,engine_size,fuel_type,transmission,mileage,doors,owner_count,price\n"
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": f"{header}b,m,2019,1.5,f,t,+70,4,1,900\nb,m,2020,1.5,f,t,8e1,4.0,2,\n"
        },
    )
    append_raw_cars(input_dir, workspace.cars)
    actual = collect_sorted_rows(
        workspace.cars.read(), "year", "mileage", "car_doors", "owner_count", "price"
    )
    assert actual == [(2019, 70, 4, 1, 900), (2020, -80, -4, 2, None)]


def test_read_tasks_are_balanced_across_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    input_sizes = [
        (0, 0),
        (5, 1000),
        (100, 1000),
        (100, 12 * landing.BYTES_PER_TASK),
        (100, 30 * landing.BYTES_PER_TASK),
    ]
    assert [
        landing.get_read_task_count(spark, *input_size) for input_size in input_sizes
    ] == [1, 5, 12, 24, 36]


def test_compaction_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_COMPACTED_FILE", 10)
    df = create_df(
        spark,
        "file_name string, date date, n bigint",
        [("a", date(2024, 1, 1), n) for n in range(50)],
    )
    table = tables.FileTable(spark, str(tmp_path))
    task_counts = []
    original_partition_by = DataFrameWriter.partitionBy
    table.append(df, df.select("file_name"))

    def record_task_count(writer, *columns):
        task_counts.append(writer._df.rdd.getNumPartitions())
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_task_count)
    table.compact()
    assert task_counts == [20]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_training_tasks_are_added_only_at_capacity():
    row_counts = [1, 76_000, 760_000, 7_600_000, 46_000_000, 460_000_000]
    assert [forest.get_training_task_count(row_count) for row_count in row_counts] == [
        1,
        8,
        12,
        12,
        24,
        240,
    ]


@pytest.mark.parametrize(
    "query",
    [
        car_files.published_tables,
        car_models.indexed_price_predictions,
        car_models.price_outliers,
        car_files.indexed_end_to_end,
        car_models.price_predictions,
        car_models.price_training,
        car_models.error_by_brand,
        car_models.feature_importance,
        car_models.holdout_error,
        car_files.prices_end_to_end,
    ],
)
def test_training_caps_partitions_to_limit_histogram_shuffle(
    spark, sample_dir, monkeypatch, query
):
    def record_task_count(_, examples_df):
        task_counts.add(examples_df.rdd.getNumPartitions())
        raise InterruptedError

    task_counts = set()
    monkeypatch.setattr(forest, "_FEWEST_ROWS_PER_TASK", 0.1)
    monkeypatch.setattr(RandomForestRegressor, "fit", record_task_count)
    with pytest.raises(InterruptedError):
        query(spark, sample_dir)
    assert task_counts == {12}


@pytest.mark.parametrize(
    "query",
    [
        car_models.indexed_price_predictions,
        car_models.price_outliers,
        car_files.indexed_end_to_end,
        car_models.price_predictions,
        car_models.price_training,
        car_models.error_by_brand,
        car_models.feature_importance,
        car_models.holdout_error,
        car_files.prices_end_to_end,
    ],
)
def test_training_shuffles_one_double_per_feature(
    spark, sample_dir, monkeypatch, query
):
    def record_dtypes(counts_df):
        feature_dtypes.add(
            tuple(sql_type for _, sql_type in counts_df.drop("label", "count").dtypes)
        )
        raise InterruptedError

    feature_dtypes = set()
    monkeypatch.setattr(forest, "materialize", record_dtypes)
    with pytest.raises(InterruptedError):
        query(spark, sample_dir)
    assert feature_dtypes == {("double",) * len(FEATURES)}


@pytest.mark.parametrize(
    "recipe",
    [DEFAULT_FEATURE_CONFIG, INDEXED_FEATURE_CONFIG],
    ids=["standard", "indexed"],
)
def test_training_examples_are_encoded_hash_partitioned_and_sorted(
    spark, sample_dir, monkeypatch, recipe
):
    monkeypatch.setattr(forest, "_FEWEST_ROWS_PER_TASK", 0.1)
    cars_df = (
        read_table(spark, sample_dir, "car_listings")
        .drop("car_id", "event_timestamp")
        .dropna()
        .distinct()
    )
    encoder = FeatureEncoder.fit(cars_df, recipe)
    unscaled_features = assemble_features(None)
    price = col("price").cast("double")
    partition_id = pmod(
        F.hash(unscaled_features, price, lit(1).cast("bigint")), lit(12)
    )
    expected_df = (
        filter_accepted(encoder.encode(cars_df))
        .sort(partition_id, "car_age", unscaled_features, price)
        .select(partition_id, "features", price)
    )
    examples_df = forest.build_training_set(cars_df, encoder, forest.PRICE).examples
    assert (
        examples_df.select(
            spark_partition_id(), vector_to_array("vector"), "label"
        ).collect()
        == expected_df.collect()
    )


def test_large_forests_are_trained_sequentially(spark, sample_dir, monkeypatch):
    def record_concurrency(regressor, _):
        active_fits.append(regressor)
        time.sleep(1)
        concurrency_levels.append(len(active_fits))
        active_fits.remove(regressor)
        raise InterruptedError

    active_fits, concurrency_levels = [], []
    monkeypatch.setattr(forest, "LARGE_FOREST_PAIRS", 1000)
    monkeypatch.setattr(RandomForestRegressor, "fit", record_concurrency)
    with pytest.raises(InterruptedError):
        evaluation.tune_depth(
            read_table(spark, sample_dir, "car_listings"),
            col("car_id") % 5 == 0,
            [2, 3, 4],
        )
    assert concurrency_levels == [1, 1, 1]


def test_scoring_sorts_by_car_age_within_partitions(spark, sample_dir):
    cars_df = read_table(spark, sample_dir, "car_listings")
    model = forest.train_model(
        cars_df, settings=forest.ForestSettings(trees=2, max_depth=2)
    )
    scored_rows = (
        model.score(cars_df)
        .filter("rejection IS NULL")
        .select(spark_partition_id(), "car_age")
        .collect()
    )
    assert scored_rows and scored_rows == sorted(scored_rows)


@pytest.fixture
def small_forests(monkeypatch):
    """Default forests to two shallow trees, for tests that only inspect the query plan."""
    monkeypatch.setattr(
        forest, "ForestSettings", partial(forest.ForestSettings, trees=2, max_depth=2)
    )


@pytest.mark.parametrize(
    "query",
    [
        car_models.price_outliers,
        car_models.price_training,
        car_models.error_by_brand,
        car_models.holdout_error,
    ],
)
def test_cars_are_sorted_before_feature_assembly(
    spark, sample_dir, small_forests, query
):
    sort_nodes = [
        line
        for line in get_physical_plan(query(spark, sample_dir)).splitlines()
        if "Sort [" in line
    ]
    assert sort_nodes and all(
        "car_age#" in line and "features#" not in line for line in sort_nodes
    )


def test_scoring_materializes_only_destination_table_columns(
    spark, sample_dir, small_forests, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "hazelot.plans.car_models.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    scored_count = car_files.indexed_end_to_end(spark, sample_dir).count()
    assert [df.columns for df in materialized_dfs] == [
        ["rejection", "predicted", "unscored"]
    ] * 2
    total_count, predicted_count, unscored_count = (
        materialized_dfs[0]
        .agg(count("*"), count("predicted"), count("unscored"))
        .first()
    )
    assert (
        predicted_count == scored_count
        and 0 < unscored_count == total_count - scored_count
    )


@pytest.mark.parametrize("one_file", [False, True])
def test_one_partition_per_core_is_repartitioned_only_if_split_from_few_files(
    spark, tmp_path, one_file
):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=1 if one_file else cores).write.parquet(
        f"{tmp_path}/table"
    )
    max_file_bytes = max(
        path.stat().st_size for path in tmp_path.glob("table/*.parquet")
    )
    partition_bytes = max_file_bytes // cores + 1 if one_file else max_file_bytes
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(partition_bytes)}
    ):
        df = spark.read.parquet(f"{tmp_path}/table")
        assert df.rdd.getNumPartitions() == cores
        assert ("Exchange" in get_physical_plan(repartition_if_small(df))) == one_file


@pytest.fixture
def large_batches(spark, monkeypatch):
    """Count the Arrow batches over 2 MB sent to Python workers when writing files to a directory."""
    large_batch_count = spark.sparkContext.accumulator(0)
    original_with_storage = landing.with_storage

    def count_large_batches(batches):
        for batch in batches:
            large_batch_count.add(int(batch.nbytes > 2 * 2**20))
            yield batch

    def spy_with_storage(df, *args):
        return original_with_storage(
            df.mapInArrow(count_large_batches, df.schema), *args
        )

    monkeypatch.setattr(landing, "with_storage", spy_with_storage)
    return large_batch_count


def create_large_archive(spark):
    columns = [
        "string(id) AS file_name",
        "timestamp(id) AS modified_at",
        "binary(repeat('x', 300000)) AS content",
    ]
    return spark.range(60, numPartitions=1).selectExpr(*columns)


def test_restore_folder_uses_small_arrow_batches(spark, tmp_path, large_batches):
    landing.restore_folder(create_large_archive(spark), str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [300_000] * 60
    assert large_batches.value == 0


def test_landing_files_uses_small_arrow_batches(
    spark, tmp_path, workspace, large_batches
):
    create_large_archive(spark).write.parquet(f"{tmp_path}/data/pm25_files.parquet")
    file_batches = land_files_in_batches(
        workspace, f"{tmp_path}/data", "pm25", utc("1970-01-01 00:00:30")
    )
    assert [
        landing.list_files(spark, workspace.landing).count() for _ in file_batches
    ] == [30, 60]
    assert large_batches.value == 0


def test_profile_does_not_sort_after_explode(spark, tmp_path):
    table = InferredTable(spark, f"{tmp_path}/table")
    assert collect_sorted_rows(table.profile()) == []
    table.append(
        landing.list_files(
            spark,
            write_files(
                tmp_path / "in", {"a": "n,t,e\n1,x,\n2,5,\n", "b": "t\ny\nz\n"}
            ),
        )
    )
    expected = [
        ("a", "n", "bigint", 2, 3, None),
        ("a", "t", "string", 2, 5, "x"),
        ("b", "t", "string", 2, None, "z"),
    ]
    assert collect_sorted_rows(table.profile()) == expected
    assert "Sort" not in get_physical_plan(table.profile()).partition("Generate")[0]


def spy_on_sort_row_counts(monkeypatch, module):
    """Patch `latest_per_entity` in ``module`` and return a list that records each call's input row count."""

    def record_row_count(df, *args, **aggregations):
        row_counts.append(df.count())
        return latest.latest_per_entity(df, *args, **aggregations)

    row_counts = []
    monkeypatch.setattr(module, "latest_per_entity", record_row_count)
    return row_counts


@pytest.mark.parametrize(("marks", "sorted_rows"), [(2, 6), (1, 54)])
def test_materialization_sorts_only_rows_with_latest_timestamp(
    spark, workspace, monkeypatch, marks, sorted_rows
):
    monkeypatch.setattr(latest, "MAX_MARKS", marks)
    row_counts = spy_on_sort_row_counts(monkeypatch, feature_store)
    store = workspace.features
    store.register(
        feature_store.FeatureView(
            "levels", "sensor", ["id"], "time", ["level"], ["revision"]
        )
    )
    data = [
        (key, utc(f"2024-01-0{day}"), revision, day - revision)
        for key in "ab"
        for day in range(1, 10)
        for revision in range(3)
    ]
    history_df = create_df(
        spark, "id string, time timestamp, revision bigint, level bigint", data
    )
    store.materialize_incremental("levels", history_df, utc("2024-02-01"))
    assert collect_sorted_rows(store.read("levels"), "id", "level") == [
        ("a", 7),
        ("b", 7),
    ]
    assert row_counts == [sorted_rows]


def test_station_directory_avoids_sorting_full_history(spark, sample_dir, monkeypatch):
    row_counts = spy_on_sort_row_counts(monkeypatch, air_reports)
    stations_df = air_reports.station_directory(
        read_table(spark, sample_dir, "pm25_readings")
    )
    assert (
        stations_df.count()
        <= row_counts[0]
        < sum(
            reading_count
            for (reading_count,) in collect_sorted_rows(stations_df, "readings")
        )
        / 50
    )
