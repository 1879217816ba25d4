"""A table with one row per key and time that supports batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from hazelot.functions.dates import DAY, period_number
from hazelot.operators.latest import latest_per_entity
from hazelot.sources.tables import ManifestStore, next_version


class KeyedTable(ManifestStore):
    """A table deduplicated on ``keys`` and ``time``, keeping the row with the highest ``order`` across all merges.

    Rows are partitioned by period, and a merge rewrites only the affected partitions. Each row tracks the
    version that first inserted its key (``inserted_in``) and the last version that merged it (``merged_in``).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str,
        order: Sequence[str],
        period_days: int = 1,
    ) -> None:
        super().__init__(spark, path)
        self.keys = [time, *keys]
        self.time = time
        self.order = order
        self.period_days = period_days

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch``, whose time column must not contain nulls. Replaying a batch leaves the data unchanged."""
        base = self.manifest()
        period_days = base.get("period_days", self.period_days)
        period = period_number(col(self.time), period_days * DAY).alias("period")
        # Safe to collect: there is at most one period per calendar day, regardless of batch size.
        affected_periods = [
            str(row.period) for row in batch.select(period).distinct().collect()
        ]
        if str(None) in affected_periods:
            raise ValueError(f"{self.time} is null in some rows")

        version = lit(next_version(base))
        df = batch.withColumns({"inserted_in": version, "merged_in": version})
        schema = df.schema
        partitions = base.get("periods", {})
        if folders_to_rewrite := [
            partitions[period_id]
            for period_id in affected_periods
            if period_id in partitions
        ]:
            df = df.unionByName(
                self.scan(folders_to_rewrite, StructType.fromJson(base["schema"]))
            )
        merged = latest_per_entity(
            df,
            self.keys,
            self.order,
            first=F.min("inserted_in"),
            last=F.max("merged_in"),
        )
        merged = merged.select(
            *batch.columns,
            col("first").alias("inserted_in"),
            col("last").alias("merged_in"),
            period,
        )

        folder = self.new_folder(base)
        merged.hint("rebalance", "period").write.partitionBy("period").parquet(
            f"{self.path}/{folder}"
        )
        periods = partitions | {
            period_id: f"{folder}/period={period_id}" for period_id in affected_periods
        }
        self.publish(
            base,
            schema=schema.jsonValue(),
            period_days=period_days,
            periods=periods,
            folders=list(periods.values()),
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``action`` that the last merge applied to its key."""
        manifest = self.require()
        version = manifest["version"]
        df = self.scan(manifest["folders"], StructType.fromJson(manifest["schema"]))
        action = (
            when(col("inserted_in") == version, "inserted")
            .when(col("merged_in") == version, "updated")
            .otherwise("kept")
        )
        return df.withColumn("action", action).drop("inserted_in", "merged_in")
