"""Helpers for building test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from hazelot.schemas import ARROW_TYPES, to_arrow_schema


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(columns, data):
    schema = to_arrow_schema(dict(map(str.split, columns.split(","))))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in data], schema
    )


def create_df(spark, columns, data):
    """Create a DataFrame from row tuples and a schema string such as 'a bigint, b string'."""
    return spark.createDataFrame(create_arrow_table(columns, data))


def rows(df):
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return _to_utc_rows(df.toArrow())


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in rows(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


def evaluate_column_function(spark, function, sql_type, values):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, f"n bigint, value {sql_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("n", function(col("value")).alias("result"))
        )
    ]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return _to_utc_rows(pa.table(connection.sql(sql)))


def write_files(directory, files):
    """Write ``{name: text or bytes}`` as files in ``directory`` and return its path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def list_file_names(directory):
    return sorted(path.name for path in Path(directory).iterdir())


def read_output_texts(directory):
    """Map the name of each output in ``directory`` to the text of its part files, concatenated in order."""
    return {
        path.name: "".join(map(Path.read_text, sorted(path.glob("part-*"))))
        for path in Path(directory).iterdir()
    }


def simulate_crash(*args, **kwargs):
    """Raise ``InterruptedError`` to simulate the job being killed during a patched step."""
    raise InterruptedError


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring row order and floating-point rounding."""
    if expected:
        assert df.columns == list(expected[0])
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted((tuple(row.values()) for row in expected), key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert not mismatches, mismatches[:2]
    assert len(actual_rows) == len(expected_rows)


def _to_utc_rows(table):
    fields = [
        (f.name, ARROW_TYPES["timestamp"] if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    def value_sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (1, value)

    return [value_sort_key(value) for value in row]
