"""Column names and SQL types of the air-quality and car data, in table order."""

from collections.abc import Mapping

import pyarrow as pa

# Expected schema of a landed air-quality file. Any numeric column may contain fractional values.
AIR_FILE_SCHEMA = {
    "station_id": "string",
    "name_th": "string",
    "name_en": "string",
    "area_th": "string",
    "area_en": "string",
    "station_type": "string",
    "lat": "double",
    "long": "double",
    "date": "date",
    "time": "string",
    "pm25_color_id": "double",
    "pm25_aqi": "double",
    "pm25_value": "double",
}

AIR_DERIVED_SCHEMA = {
    "year": "bigint",
    "month": "bigint",
    "day": "bigint",
    "pm25_category": "string",
}

TRANSFORMED_AIR_FILE_SCHEMA = AIR_FILE_SCHEMA | AIR_DERIVED_SCHEMA

# Schema of cleaned readings that arrived already parsed, each with an ID assigned at ingestion.
READINGS_SCHEMA = (
    {"reading_id": "bigint", "source_file": "string", "arrived_at": "timestamp"}
    | TRANSFORMED_AIR_FILE_SCHEMA
    | {"pm25_color_id": "bigint", "pm25_aqi": "bigint"}
)

# Expected schema of a landed car file after its column names are normalized.
CAR_FILE_SCHEMA = {
    "brand": "string",
    "model": "string",
    "year": "bigint",
    "engine_size": "double",
    "fuel_type": "string",
    "transmission": "string",
    "mileage": "bigint",
    "car_doors": "bigint",
    "owner_count": "bigint",
    "price": "bigint",
}

CAR_RENAMES = {"doors": "car_doors"}

CARS_SCHEMA = CAR_FILE_SCHEMA | {
    "price_per_mile": "double",
    "event_timestamp": "timestamp",
}

# Car files have no ID column, so the table adds a surrogate ID that is unique within each file.
CAR_TABLE_SCHEMA = {"record_id": "bigint"} | CARS_SCHEMA

# Composite primary key of the car table, also the join key between predictions and cars.
CAR_KEY = ("file_name", "record_id")

# Transformed car files are not yet validated against the declared types, so any numeric value may be fractional.
TRANSFORMED_CAR_FILE_SCHEMA = {
    name: "double" if sql_type == "bigint" else sql_type
    for name, sql_type in CARS_SCHEMA.items()
}

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def quote_identifier(name: str) -> str:
    """Backtick-quote ``name`` so Spark parses it as a single identifier, even with special characters."""
    return "`{}`".format(name.replace("`", "``"))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert ``columns`` to a Spark DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )


def to_arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """Convert ``columns`` to an Arrow schema."""
    return pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
