"""Tables whose schema is inferred from the loaded files and evolves with them.

Values are stored as raw strings and cast on read, so a later file can add a column or widen a type
without rewriting existing rows or losing data.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain, count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, when

from hazelot.functions.numbers import parse_number
from hazelot.operators.profiling import infer_compatible_types
from hazelot.operators.records import filter_data_records, split_records, value
from hazelot.schemas import quote_identifier
from hazelot.sources.pieces import read_chunks
from hazelot.sources.tables import FileTable, Manifest

SOURCE_COLUMN = "source_file"

_COLUMN_SUMMARIES_TYPE = "array<struct<column_name string, column_type string, filled bigint, number_sum double, max_text string>>"


@dataclass(frozen=True)
class InferredColumn:
    """A column's source header (``written``), output ``name`` and compatible types (``fit``, None if no values)."""

    written: str
    name: str
    fit: list[str] | None

    @property
    def sql_type(self) -> str:
        """The narrowest compatible type, defaulting to string."""
        return self.fit[0] if self.fit else "string"

    def widened(self, types: list[str] | None) -> Self:
        """Return the column widened to accept new values whose compatible types are ``types``."""
        if types is None or self.fit is None:
            return self if types is None else replace(self, fit=types)
        return replace(
            self, fit=[sql_type for sql_type in self.fit if sql_type in types]
        )


@dataclass(frozen=True)
class InferredSchema:
    """A schema with one column per case-sensitive header name.

    Spark column names are case-insensitive, so collisions get a numeric suffix: 'Date' after 'date' becomes
    'Date_2'. A file's own ``source_file`` column is also suffixed. Among new names, lowercase ones take precedence.
    """

    columns: Sequence[InferredColumn] = ()

    @classmethod
    def of(cls, manifest: Manifest) -> Self:
        """Load the schema from a table version's manifest."""
        return cls(
            [
                InferredColumn(**column)
                for column in manifest.get("properties", {}).get("columns", [])
            ]
        )

    def widened_by(self, chunks: DataFrame) -> Self:
        """Return the schema widened to cover ``chunks``. Existing columns keep their names and positions."""
        inferred = infer_compatible_types(chunks)
        columns = [
            column.widened(inferred.pop(column.written, None))
            for column in self.columns
        ]
        used_names = {SOURCE_COLUMN, "", *(column.name.lower() for column in columns)}
        names = {}
        for header in sorted(inferred, key=lambda name: name != name.lower()):
            candidates = chain([header], (f"{header}_{suffix}" for suffix in count(2)))
            names[header] = next(
                name for name in candidates if name.lower() not in used_names
            )
            used_names.add(names[header].lower())
        return replace(
            self,
            columns=columns
            + [
                InferredColumn(name, names[name], types)
                for name, types in inferred.items()
            ],
        )

    def texts(self, chunks: DataFrame, strict: bool = False) -> DataFrame:
        """Parse ``chunks`` into the storage layout: ``file_name`` plus string columns named by position."""
        stored_columns = {
            f"c{position}": column.written
            for position, column in enumerate(self.columns)
        }
        records = filter_data_records(split_records(chunks, stored_columns), strict)
        return records.select(
            "file_name", *(value(name).alias(name) for name in stored_columns)
        )

    def casts(self) -> list[tuple[str, str, str]]:
        """Return ``(stored name, SQL type, output name)`` for each stored column."""
        data_casts = (
            (f"c{position}", column.sql_type, column.name)
            for position, column in enumerate(self.columns)
        )
        return [("file_name", "string", SOURCE_COLUMN), *data_casts]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast the stored columns to their inferred types and apply their output names."""
        return raw_df.select(
            *(
                F.col(stored).cast(sql_type).alias(name)
                for stored, sql_type, name in self.casts()
            )
        )


class _TextTable(FileTable):
    """A table of raw strings, exposed to SQL with the inferred column names and types."""

    def _view_columns(self, manifest: Manifest) -> list[tuple[str, str, str]]:
        return InferredSchema.of(manifest).casts()


class InferredTable:
    """A table at ``path`` that ingests CSV files with arbitrary columns, loading each file once.

    If ``name`` is given, the table is also registered as a Spark catalog view whose schema is updated on every load.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self._texts = _TextTable(spark, path, {"file_name": "string"}, name)

    def schema(self) -> InferredSchema:
        """Return the schema inferred from all files loaded so far."""
        return InferredSchema.of(self._texts.manifest())

    def append(self, files: DataFrame) -> None:
        """Load new files from the listing, committing rows and schema atomically. An unreadable file fails the load."""
        new_files = self._texts.unloaded(files)
        if new_files.isEmpty():
            self._texts.declare()
        else:
            chunks = read_chunks(new_files)
            schema = self.schema().widened_by(chunks)
            self._texts.append(
                schema.texts(chunks, strict=True), new_files, asdict(schema)
            )

    def read(self) -> DataFrame:
        """Return all rows with ``source_file`` and one typed column per header name."""
        return self.schema().typed(self._texts.read())

    def profile(self) -> DataFrame:
        """Return the non-null count, numeric sum and maximum non-numeric value per file and non-empty column.

        Spark uses sort-based aggregation for the maximum of a string, so columns are unpivoted after aggregating.
        """
        summaries = []
        for column in self.schema().columns:
            col = F.col(quote_identifier(column.name))
            text = col.cast("string")
            if column.sql_type in ("bigint", "double"):
                number = col.cast("double")
                max_text = lit(None).cast("string")
            else:
                number = parse_number(text)
                max_text = F.max(when(number.isNull(), text))
            summary = struct(
                lit(column.written),
                lit(column.sql_type),
                F.count(col),
                F.sum(number),
                max_text,
            )
            summaries.append(summary)
        by_file = (
            self.read()
            .groupBy(SOURCE_COLUMN)
            .agg(array(*summaries).cast(_COLUMN_SUMMARIES_TYPE).alias("summaries"))
        )
        return by_file.select(
            F.col(SOURCE_COLUMN).alias("file_name"), inline("summaries")
        ).filter("filled > 0")
