"""Versioned Parquet tables with atomic commits.

``mode("overwrite")`` deletes a table before writing the new data, and ``mode("append")`` can fail after a
partial commit. Here every change is written to a new folder and then committed with a small numbered
manifest that lists the active folders. An interrupted job leaves the table unchanged, and a reader
keeps the version that it started with. Each table supports one writer at a time.

A named table is also registered as a view in Spark's catalog. The view is replaced after each commit,
so SQL users can query the table without this package.
"""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hazelot.operators.manifests import exclude_files
from hazelot.operators.tuning import apply_join_hint
from hazelot.schemas import to_ddl, quote_identifier
from hazelot.session import materialize, session_settings
from hazelot.sources.filesystem import Storage, qualify_path

Manifest = dict[str, Any]

# Once a table has this many ledgers (logs of loaded files), the next load merges them into one.
MAX_LEDGERS = 6

ROWS_PER_COMPACTED_FILE = 2_000_000

# Output files are hash-partitioned across tasks, so use several tasks per full file to keep large ones from colliding.
_TASKS_PER_COMPACTED_FILE = 4

# A task writes up to this many date partitions concurrently, then falls back to sorting its remaining rows by date.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version while this one was being prepared."""


class ManifestStore:
    """Manages the versioned manifests of a table, model or registry stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been published."""
        storage = Storage()
        names = (entry.base_name for entry in storage.entries(f"{self.path}/_versions"))
        latest = max((name for name in names if name[0].isdigit()), default=None)
        return storage.read_json(f"{self.path}/_versions/{latest}") if latest else {}

    def require(self) -> Manifest:
        """Return the latest manifest, raising ``FileNotFoundError`` if there is none."""
        manifest = self.manifest()
        if not manifest:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        return manifest

    def properties(self) -> dict[str, Any]:
        """Return the properties stored with the latest version."""
        return self.manifest().get("properties", {})

    def scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        """Read the Parquet files in ``folders``, which are relative to ``path``."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def new_folder(self, base: Manifest) -> str:
        """Generate a unique folder name, relative to ``path``, for the version after ``base``."""
        return f"v{next_version(base):08d}-{uuid.uuid4().hex[:12]}"

    def publish(self, base: Manifest, **content: Any) -> None:
        """Publish ``content`` as the manifest after ``base``, raising `ConcurrentWriteError` on a conflict."""
        storage, version = Storage(), next_version(base)
        uri = f"{self.path}/_versions/{version:012d}.json"
        payload = json.dumps({**content, "version": version}, indent=1).encode()
        with storage.draft_folder(self.path) as staging_folder, storage.create(
            uri, staging_folder
        ) as file:
            file.write(payload)
        with storage.open(uri) as file:
            if file.read() != payload:
                raise ConcurrentWriteError(
                    f"version {version} of {self.path} was written by someone else"
                )


def next_version(base: Manifest) -> int:
    """Return the version number that follows ``base``. Versions start at 1."""
    return base.get("version", 0) + 1


class VersionedTable(ManifestStore, ABC):
    """Base class for tables with an optional catalog view ``name`` that excludes the ``hidden`` columns.

    Both settings are stored in the manifest, so later writers refresh the view without passing them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        hidden: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.name, self.hidden = name, hidden

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current version of the table."""

    def as_published(self) -> DataFrame:
        """Read the table through its catalog view, or directly if it has no name."""
        return self.spark.table(self.name) if self.name else self.read()

    def publish(self, base: Manifest, **content: Any) -> None:
        """Publish the next version and refresh the catalog view."""
        super().publish(base, view=self._view(self.manifest()), **content)
        self.declare()

    def declare(self) -> None:
        """Point the catalog view at the current version. Jobs also call this to recover from an interrupted publish."""
        manifest = self.manifest()
        if not (view := self._view(manifest)):
            return
        source = self._sql_source(manifest)
        select_exprs = [
            f"CAST({quote_identifier(source_column) if source else 'NULL'} AS {sql_type}) AS {quote_identifier(name)}"
            for source_column, sql_type, name in self._view_columns(manifest)
            if name not in view["hidden"]
        ]
        source_clause = f"FROM {source}" if source else "WHERE false"
        view_name = ".".join(map(quote_identifier, view["name"].split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(select_exprs)} {source_clause}"
        )

    def _view(self, manifest: Manifest) -> dict[str, Any] | None:
        return (
            {"name": self.name, "hidden": list(self.hidden)}
            if self.name
            else manifest.get("view")
        )

    def _view_columns(self, manifest: Manifest) -> list[tuple[str, str, str]]:
        """Return (stored name, SQL type, name in the view) for each column."""
        return [
            (field.name, field.dataType.simpleString(), field.name)
            for field in self._schema(manifest)
        ]

    def _schema(self, manifest: Manifest) -> StructType:
        return StructType.fromJson((manifest or self.require())["schema"])

    @abstractmethod
    def _sql_source(self, manifest: Manifest) -> str | None:
        """Return the SQL source for the view's FROM clause, or None if there are no data files."""

    def _sql_files(self, folder: str) -> str:
        return f"parquet.{quote_identifier(f'{self.path}/{folder}')}"


class Table(VersionedTable):
    """A table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        manifest = self.require()
        return self.scan(manifest["folders"], self._schema(manifest))

    def overwrite(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically replace the data and properties. ``rows`` may be derived from the current version."""
        base = self.manifest()
        folder = self.new_folder(base)
        rows.write.parquet(f"{self.path}/{folder}")
        self.publish(
            base,
            schema=rows.schema.jsonValue(),
            folders=[folder],
            properties=properties or {},
        )

    def _sql_source(self, manifest: Manifest) -> str:
        return self._sql_files(manifest["folders"][0])


class FileTable(VersionedTable):
    """A table that tracks which source files it has loaded and the ``file_name`` of each row.

    Each load takes the rows and their source files, with an optional ``sha256``. Files with no rows are
    also recorded as loaded. If ``columns`` is declared, the table can be read before its first load.

    Data is stored as standard partitioned Parquet under ``rows/load=<load>/``, subpartitioned by ``date``
    if that column exists and has the date type. Date filters therefore benefit from partition pruning.
    """

    _LEDGER = "file_name string, sha256 string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str] | None = None,
        name: str | None = None,
        hidden: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, name, hidden)
        self.columns = columns
        self._own_loads: list[str] = []

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._stored(self.manifest()).drop("load")

    def loaded_files(self) -> DataFrame:
        """Return the name and hash of every loaded file."""
        return self.scan(self.manifest().get("ledgers", []), self._LEDGER)

    def unloaded(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that have not been loaded yet."""
        return exclude_files(files, self.loaded_files())

    def append(
        self,
        rows: DataFrame,
        files: DataFrame,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows from `unloaded` files. New columns are allowed and read as null in existing rows."""
        base = self.manifest()
        if len(base.get("ledgers", [])) < MAX_LEDGERS:
            self._load(base, rows, _build_file_log(files), properties)
        else:
            self._load(
                base | {"ledgers": []},
                rows,
                self.loaded_files().union(_build_file_log(files)),
                properties,
            )

    def replace_files(self, rows: DataFrame, files: DataFrame) -> None:
        """Replace all existing rows from ``files`` with ``rows``, rewriting only the affected partitions."""
        base = self.manifest()
        file_names = apply_join_hint(files.select("file_name"))
        existing = self._stored(base)
        partition = expr(_partition_name_sql(rows.schema))
        # Safe to collect: there is at most one partition per load and calendar day, regardless of row count.
        affected_partitions = [
            row[0]
            for row in existing.join(file_names, "file_name", "semi")
            .select(partition)
            .distinct()
            .collect()
        ]
        unchanged_rows = (
            existing.filter(partition.isin(affected_partitions))
            .join(file_names, "file_name", "anti")
            .drop("load")
        )
        file_log = exclude_files(self.loaded_files(), files).union(
            _build_file_log(files)
        )
        updated_base = base | {
            "ledgers": [],
            "rewritten": [*base.get("rewritten", []), *affected_partitions],
        }
        self._load(
            updated_base,
            rows.unionByName(unchanged_rows),
            file_log,
            base.get("properties"),
        )

    def overwrite(
        self,
        rows: DataFrame,
        files: DataFrame,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table and reset the log of loaded files."""
        self._load(
            {"version": self.manifest().get("version", 0)},
            rows,
            _build_file_log(files),
            properties,
        )

    def compact(self) -> list[str]:
        """Compact all loads into one, with one file per `ROWS_PER_COMPACTED_FILE` rows in each date partition.

        Superseded loads written by this instance are then deleted. Loads from earlier runs may still have
        readers, so their folders are returned for later cleanup.
        """
        base = self.require()
        rows = self._stored(base).drop("load")
        if partition_cols := _partition_columns(rows.schema):
            partition_sizes = materialize(
                rows.groupBy(*partition_cols).agg(
                    (count("*") / ROWS_PER_COMPACTED_FILE).alias("_files")
                )
            )
            num_tasks = math.ceil(
                (partition_sizes.agg(F.sum("_files")).first()[0] or 0)
                * _TASKS_PER_COMPACTED_FILE
            )
            num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
            file_counts = partition_sizes.withColumn("_files", ceil("_files"))
            # Safe to broadcast: there is at most one row per calendar day.
            joined = rows.join(
                broadcast(file_counts.filter("_files > 1")), partition_cols, "left"
            )
            salt = when(
                col("_files") > 1,
                pmod(xxhash64(*map(quote_identifier, rows.columns)), "_files"),
            )
            rows = joined.repartition(num_tasks, *partition_cols, salt).select(
                *map(quote_identifier, rows.columns)
            )
        else:
            rows = rows.hint("rebalance")
        self._load(
            {"version": base["version"]},
            rows,
            self.loaded_files(),
            base["properties"],
            arranged=True,
        )
        for load_id in self._own_loads[:-1]:
            Storage().discard(self._rows_folder(load_id))
        return [
            self._rows_folder(load_id)
            for load_id in base["loads"]
            if load_id not in self._own_loads
        ]

    def _load(
        self,
        kept: Manifest,
        rows: DataFrame,
        file_log: DataFrame,
        properties: Mapping[str, Any] | None,
        arranged: bool = False,
    ) -> None:
        """Write and publish ``rows`` and ``file_log`` on top of ``kept``, the manifest entries to carry forward."""
        schema_widened = kept.get("widened", False)
        if kept.get("loads"):
            _validate_schema_compatibility(self._schema(kept), rows.schema)
            schema_widened |= len(rows.schema) > len(self._schema(kept))
        load_id = self.new_folder(kept)
        partition_cols = _partition_columns(rows.schema)
        self._own_loads.append(load_id)
        # Rebalancing sends each date to one task, but lets adaptive execution split skewed partitions.
        output_rows = (
            rows.hint("rebalance", *partition_cols)
            if partition_cols and not arranged
            else rows
        )
        with session_settings(
            rows.sparkSession, _CONCURRENT_WRITER_CONF if arranged else {}
        ):
            output_rows.write.partitionBy(*partition_cols).parquet(
                self._rows_folder(load_id)
            )
        file_log.distinct().write.parquet(f"{self.path}/files/{load_id}")
        has_files = any(
            entry.base_name[0] not in "._"
            for entry in Storage().entries(self._rows_folder(load_id))
        )
        self.publish(
            kept,
            schema=rows.schema.jsonValue(),
            loads=[*kept.get("loads", []), *([load_id] if has_files else [])],
            rewritten=kept.get("rewritten", []),
            widened=schema_widened,
            ledgers=[*kept.get("ledgers", []), f"files/{load_id}"],
            properties=properties or {},
        )

    def _stored(self, manifest: Manifest) -> DataFrame:
        """Read the active rows of ``manifest``, including the ``load`` partition column."""
        schema = self._schema(manifest).add("load", "string")
        if not manifest.get("loads"):
            return self.scan([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
        rows = reader.parquet(*map(self._rows_folder, manifest["loads"]))
        return rows.filter(self._in_force_sql(manifest)).select(
            *map(quote_identifier, schema.names)
        )

    def _schema(self, manifest: Manifest) -> StructType:
        if self.columns and not manifest:
            return StructType.fromDDL(to_ddl({"file_name": "string", **self.columns}))
        return super()._schema(manifest)

    def _sql_source(self, manifest: Manifest) -> str | None:
        """Build a SQL source that lists only the active loads and merges their schemas only if they differ."""
        if not manifest.get("loads"):
            return None
        source = self._sql_files("rows/load={" + ",".join(manifest["loads"]) + "}")
        options = f"basePath = {_sql_string_literal(f'{self.path}/rows')}, mergeSchema = {manifest.get('widened', False)}"
        return f"{source} WITH ({options}) WHERE {self._in_force_sql(manifest)}"

    def _in_force_sql(self, manifest: Manifest) -> str:
        """Build a SQL predicate that selects the active rows using only partition columns."""
        condition = f"load IN ({', '.join(map(repr, manifest['loads']))})"
        if rewritten := ", ".join(map(repr, manifest["rewritten"])):
            condition += f" AND {_partition_name_sql(self._schema(manifest))} NOT IN ({rewritten})"
        return condition

    def _rows_folder(self, load_id: str) -> str:
        return f"{self.path}/rows/load={load_id}"


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a versioned table or plain Parquet by path, or a catalog table by name."""
    manifest = ManifestStore(spark, table).manifest()
    if manifest:
        return (FileTable if "loads" in manifest else Table)(spark, table).read()
    if "/" in table or Storage().exists(qualify_path(spark, table)):
        return spark.read.parquet(table)
    return spark.table(table)


def _build_file_log(files: DataFrame) -> DataFrame:
    sha256 = col("sha256") if "sha256" in files.columns else lit(None).cast("string")
    return files.select("file_name", sha256.alias("sha256"))


def _partition_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if (field.name, field.dataType.simpleString()) == ("date", "date")
    ]


def _partition_name_sql(schema: StructType) -> str:
    """Build a SQL expression for the name of a row's partition."""
    parts = ", ".join(
        f"string({name})" for name in ["load", *_partition_columns(schema)]
    )
    return f"concat_ws('/', {parts})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_schema_compatibility(existing: StructType, incoming: StructType) -> None:
    def get_column_types(schema: StructType) -> set[tuple[str, str]]:
        return {(field.name, field.dataType.simpleString()) for field in schema}

    if not get_column_types(existing) <= get_column_types(
        incoming
    ) or _partition_columns(existing) != _partition_columns(incoming):
        raise ValueError(
            f"the table holds {existing.simpleString()}, not {incoming.simpleString()}"
        )
