"""Storage layout for the outputs of each pipeline step."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from hazelot.plans.feature_store import FeatureStore
from hazelot.schemas import CAR_KEY, CAR_TABLE_SCHEMA, TRANSFORMED_AIR_FILE_SCHEMA
from hazelot.session import new_scratch_folder
from hazelot.sources.inferred import InferredTable
from hazelot.sources.tables import FileTable, Table


@dataclass(frozen=True)
class Workspace:
    """One dataset's folders and tables under a common ``root`` on shared storage.

    ``names`` maps tables, such as 'readings', 'cars' and 'price_predictions', to their Spark catalog names.
    """

    spark: SparkSession
    root: str
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, named: Sequence[str] = ()) -> Self:
        """Create an empty workspace in the cluster's shared folder. Tables in ``named`` get unique catalog names."""
        root = new_scratch_folder(spark, "workspace")
        return cls(spark, root, {table: f"{table}_{root[-12:]}" for table in named})

    @property
    def landing(self) -> str:
        """The landing folder for raw files."""
        return f"{self.root}/landing"

    @property
    def transformed(self) -> str:
        """The output folder for transformed files."""
        return f"{self.root}/transformed"

    @property
    def staging(self) -> str:
        """The storage location for staged files."""
        return f"{self.root}/staging"

    @property
    def readings(self) -> FileTable:
        """The table of readings ingested from air-quality files."""
        return self.file_table("readings", TRANSFORMED_AIR_FILE_SCHEMA)

    @property
    def inferred_readings(self) -> InferredTable:
        """The table of the same readings, with its schema inferred from the files."""
        return InferredTable(
            self.spark,
            f"{self.root}/tables/inferred_readings",
            self.names.get("inferred_readings"),
        )

    @property
    def cars(self) -> FileTable:
        """The typed car table."""
        return self.file_table("cars", CAR_TABLE_SCHEMA, hidden=CAR_KEY)

    @property
    def features(self) -> FeatureStore:
        """The feature store."""
        return FeatureStore(self.spark, f"{self.root}/features")

    def table(self, name: str, hidden: Sequence[str] = ()) -> Table:
        """Return a table that is overwritten on each run."""
        return Table(
            self.spark, f"{self.root}/tables/{name}", self.names.get(name), hidden
        )

    def file_table(
        self, name: str, columns: dict[str, str], hidden: Sequence[str] = ()
    ) -> FileTable:
        """Return a table with the schema ``columns`` that is loaded incrementally by file."""
        return FileTable(
            self.spark,
            f"{self.root}/tables/{name}",
            columns,
            self.names.get(name),
            hidden,
        )

    def report(self, step: str) -> Table:
        """Return the report table for the latest run of ``step``."""
        return Table(self.spark, f"{self.root}/reports/{step}")

    def model(self, name: str) -> str:
        """Return the path to a model's folder."""
        return f"{self.root}/models/{name}"
