"""Transform raw car files, validate them against the schema and load the car table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    greatest,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nanvl,
    transform,
    when,
)

from hazelot.functions.cars import price_per_mile
from hazelot.functions.dates import parse_timestamp, get_run_timestamp
from hazelot.functions.numbers import (
    is_number,
    parse_double,
    parse_integer,
    parse_number,
    parse_whole,
)
from hazelot.operators.columns import (
    conform_schema,
    lowercase_columns,
    rename_columns,
    add_event_timestamp,
)
from hazelot.operators.file_checks import (
    FileValidationRules,
    extract_valid_rows,
    filter_passed_files,
)
from hazelot.operators.manifests import CSV_OR_GZIP, map_to_raw_names, filter_by_suffix
from hazelot.operators.records import (
    filter_data_records,
    has_columns,
    split_records,
    value,
)
from hazelot.plans.file_transform import Derived, pending_in_folder, transform_files
from hazelot.schemas import (
    CARS_SCHEMA,
    CAR_FILE_SCHEMA,
    CAR_RENAMES,
    TRANSFORMED_CAR_FILE_SCHEMA,
)
from hazelot.sources.landing import list_files
from hazelot.sources.outputs import OutputFolder, list_outputs
from hazelot.sources.pieces import read_chunks
from hazelot.sources.tables import FileTable

_INTEGER_COLUMNS = [
    name for name, sql_type in CAR_FILE_SCHEMA.items() if sql_type == "bigint"
]


def normalize_car_header(name: Column) -> Column:
    """Lowercase a header name and map it to the car table's column name."""
    lowered = lower(name)
    return coalesce(
        *(when(lowered == old, new) for old, new in CAR_RENAMES.items()), lowered
    )


def car_transform_rules() -> FileValidationRules:
    """Build rules requiring unique column names, and numeric price and mileage if both columns are present."""
    input_columns = ["price", "mileage"]
    return FileValidationRules(
        columns=input_columns,
        normalize=normalize_car_header,
        parsed={name: parse_number(value(name)) for name in input_columns},
        header_faults={"duplicate_column": _has_duplicate_names()},
        record_faults={
            "not_a_number": has_columns(*input_columns)
            & (_has_parse_error("price") | _has_parse_error("mileage"))
        },
    )


def car_load_rules(transformed: bool = False) -> FileValidationRules:
    """Build rules requiring all schema columns, correctly typed: ten in raw files, twelve in transformed files."""

    def any_unparsed_matches(is_invalid: Callable[[Column], Column]) -> Column:
        unparsed_values = array(
            *(when(isnull(name), value(name)) for name in _INTEGER_COLUMNS)
        )
        return greatest(*map(_has_parse_error, _INTEGER_COLUMNS)) & exists(
            array_compact(unparsed_values), is_invalid
        )

    columns = list(CARS_SCHEMA if transformed else CAR_FILE_SCHEMA)
    # Spark runs higher-order functions in interpreted mode, so use them only for numbers that are not plain digits.
    parsed = {name: parse_integer(value(name)) for name in _INTEGER_COLUMNS}
    parsed["engine_size"] = parse_number(value("engine_size"))
    error_conditions = {
        "not_a_number": any_unparsed_matches(lambda text: ~is_number(text))
        | _has_parse_error("engine_size"),
        "not_whole": any_unparsed_matches(lambda text: parse_whole(text).isNull()),
    }
    if transformed:
        parsed["price_per_mile"] = parse_double(value("price_per_mile"))
        parsed["event_timestamp"] = parse_timestamp(value("event_timestamp"))
        error_conditions["not_a_number"] |= _has_parse_error("price_per_mile")
        error_conditions["bad_timestamp"] = _has_parse_error("event_timestamp")
    return FileValidationRules(
        columns=columns,
        normalize=normalize_car_header,
        parsed=parsed,
        header_faults={
            "duplicate_column": _has_duplicate_names(),
            "missing_column": ~has_columns(*columns),
        },
        record_faults=error_conditions,
    )


def car_derivations(now: datetime) -> list[Derived]:
    """Define the derived columns: price per mile, if the file has its inputs, and the run timestamp."""
    return [
        Derived(
            "price_per_mile",
            "double",
            price_per_mile(col("price"), col("mileage")),
            ["price", "mileage"],
        ),
        Derived("event_timestamp", "timestamp", lit(now)),
    ]


def transform_car_files(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str | OutputFolder,
    now: datetime | None = None,
    previous_outputs: DataFrame | None = None,
    strict: bool = False,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Write ``transformed_<name>`` for each new file, and return a report on each attempted file.

    ``previous_outputs`` lists outputs of earlier runs that are no longer in ``output_folder``.
    """
    outputs = OutputFolder.of(spark, output_folder)
    pending_files = pending_in_folder(spark, landing_folder, outputs, previous_outputs)
    derived_columns = car_derivations(get_run_timestamp(now))
    return transform_files(
        pending_files,
        outputs,
        car_transform_rules(),
        derived_columns,
        strict,
        piece_bytes,
    )


def read_transformed_cars(output_files: DataFrame) -> DataFrame:
    """Read transformed files without type validation. Numeric columns become doubles, or null if unparseable."""
    records = filter_data_records(
        split_records(read_chunks(output_files), list(CARS_SCHEMA)), strict=True
    )
    columns = {name: _parse_lenient(name) for name in CAR_FILE_SCHEMA}
    # NaN from 0/0 is written as a null marker. Restore it: only 0/0 gives a missing ratio for two numeric inputs.
    ratio = coalesce(parse_double(value("price_per_mile")), lit(float("nan")))
    columns["price_per_mile"] = when(
        value("price").isNotNull() & value("mileage").isNotNull(), ratio
    )
    columns["event_timestamp"] = parse_timestamp(value("event_timestamp"))
    return records.select(
        "file_name", *(column.alias(name) for name, column in columns.items())
    )


def clean_car_files(
    files: DataFrame, now: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Transform raw files without writing output, and return the rows and the validation report."""
    columns = {name: _parse_lenient(name) for name in CAR_FILE_SCHEMA}
    columns |= {
        derived.name: derived.value()
        for derived in car_derivations(get_run_timestamp(now))
    }
    return extract_valid_rows(
        read_chunks(files), car_transform_rules().also_reading(CAR_FILE_SCHEMA), columns
    )


def replace_cars(
    transformed_folder: str | OutputFolder,
    table: FileTable,
    strict: bool = False,
    properties: dict | None = None,
) -> DataFrame:
    """Overwrite the car table with all valid transformed files in one write, and return the validation report.

    If there are no valid files, as with a missing or empty folder, the table is left unchanged.
    """
    rows, report = _read_typed_cars(
        _list_transformed_files(table.spark, transformed_folder), None, strict
    )
    if not filter_passed_files(report).isEmpty():
        table.overwrite(rows, filter_passed_files(report), properties)
    return report


def append_transformed_cars(
    transformed_folder: str | OutputFolder, table: FileTable, strict: bool = False
) -> DataFrame:
    """Append valid transformed files that are not yet loaded, and return the validation report."""
    return _append_car_files(
        _list_transformed_files(table.spark, transformed_folder), table, None, strict
    )


def append_raw_cars(
    landing_folder: str,
    table: FileTable,
    now: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append raw plain or gzipped CSV files that are not yet loaded, adding the two derived columns."""
    raw_files = filter_by_suffix(list_files(table.spark, landing_folder), CSV_OR_GZIP)
    return _append_car_files(raw_files, table, get_run_timestamp(now), strict)


def import_cars(
    cars: DataFrame,
    table: FileTable,
    now: datetime | None = None,
    source_name: str = "",
) -> None:
    """Initialize the car table from a DataFrame, recording ``source_name`` as its file name."""
    cars = rename_columns(lowercase_columns(cars), CAR_RENAMES)
    if "event_timestamp" not in cars.columns:
        cars = add_event_timestamp(cars, now)
    cars = cars.withColumn(
        "price_per_mile", _nan_to_null(price_per_mile(col("price"), col("mileage")))
    )
    file_name = lit(source_name).alias("file_name")
    table.overwrite(
        conform_schema(cars, CARS_SCHEMA).select(file_name, _record_id(), "*"),
        table.spark.range(1).select(file_name),
    )


def _list_transformed_files(
    spark: SparkSession, folder: str | OutputFolder
) -> DataFrame:
    return map_to_raw_names(filter_by_suffix(list_outputs(spark, folder), CSV_OR_GZIP))


def _append_car_files(
    files: DataFrame, table: FileTable, now: datetime | None, strict: bool
) -> DataFrame:
    rows, report = _read_typed_cars(table.unloaded(files), now, strict)
    if not filter_passed_files(report).isEmpty():
        table.append(rows, filter_passed_files(report))
    return report


def _read_typed_cars(
    files: DataFrame, now: datetime | None, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Return typed rows from valid files and the validation report. Files are treated as raw if ``now`` is set."""
    rules = car_load_rules(transformed=now is None)
    columns = {name: _typed_value(name) for name in rules.columns}
    if now is not None:
        columns["price_per_mile"] = price_per_mile(columns["price"], columns["mileage"])
        columns["event_timestamp"] = lit(now)
    columns["price_per_mile"] = _nan_to_null(columns["price_per_mile"])
    rows, report = extract_valid_rows(read_chunks(files), rules, columns, strict)
    return rows.select("file_name", _record_id(), *CARS_SCHEMA), report


def _record_id() -> Column:
    return monotonically_increasing_id().alias("record_id")


def _typed_value(name: str) -> Column:
    """Return a column's value as its schema type, for a record validated by `car_load_rules`."""
    if name in _INTEGER_COLUMNS:
        # A higher-order function keeps the large fallback expression for other number formats out of codegen.
        return when(
            _has_parse_error(name), transform(array(value(name)), parse_whole)[0]
        ).otherwise(col(name))
    return value(name) if CARS_SCHEMA[name] == "string" else col(name)


def _has_parse_error(name: str) -> Column:
    """Check whether a column has a non-null raw value but a null parsed value."""
    return value(name).isNotNull() & isnull(name)


def _parse_lenient(name: str) -> Column:
    return (
        value(name)
        if TRANSFORMED_CAR_FILE_SCHEMA[name] == "string"
        else parse_number(value(name))
    )


def _nan_to_null(ratio: Column) -> Column:
    """Replace NaN with null, which is how the car table stores 0/0."""
    return nanvl(ratio, lit(None).cast("double"))


def _has_duplicate_names() -> Column:
    return array_size(array_distinct("names")) < col("width")
