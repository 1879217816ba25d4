"""Incrementally materialized snapshots of each entity's latest features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, when

from hazelot.functions.dates import as_utc
from hazelot.operators.columns import union_batches
from hazelot.operators.latest import (
    filter_latest_candidates,
    latest_per_entity,
    compute_time_ranges,
)
from hazelot.operators.tuning import apply_join_hint
from hazelot.sources.tables import Table, ManifestStore


@dataclass(frozen=True)
class FeatureView:
    """Definition of a source's entity keys, event time column and feature columns.

    ``tiebreak`` orders rows with the same entity and event time. ``day`` optionally names a stored column
    with the UTC date of ``time``, used to push a run's time range down to the scan.
    """

    name: str
    entity: str
    keys: list[str]
    time: str
    features: list[str]
    tiebreak: list[str]
    day: str | None = None

    def rows(
        self,
        source: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Select the view's columns from ``source`` for rows between ``start`` and ``end``, inclusive."""
        if start:
            source = source.filter(col(self.time) >= start)
            source = (
                source.filter(col(self.day) >= start.date()) if self.day else source
            )
        if end:
            source = source.filter(col(self.time) <= end)
            source = source.filter(col(self.day) <= end.date()) if self.day else source
        columns = dict.fromkeys([*self.keys, self.time, *self.features, *self.tiebreak])
        return source.select(*columns).dropna(subset=[*self.keys, self.time])


class FeatureStore:
    """Feature views registered under ``path``, each with a snapshot and its materialization end time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._registry = ManifestStore(spark, f"{path}/registry")
        self.spark, self.path = spark, path

    def register(self, view: FeatureView) -> None:
        """Register a view and its entity idempotently. Raise ``ValueError`` on a conflicting definition."""
        manifest = self._registry.manifest()
        entities = manifest.get("entities", {})
        views = manifest.get("views", {})
        if entities.get(view.entity, view.keys) != view.keys or views.get(
            view.name, asdict(view)
        ) != asdict(view):
            raise ValueError(
                f"{view.name} or its entity is already registered with another definition"
            )
        if view.name not in views:
            entities = entities | {view.entity: view.keys}
            views = views | {view.name: asdict(view)}
            self._registry.publish(manifest, entities=entities, views=views)

    def view(self, name: str) -> FeatureView:
        """Return a registered view by name."""
        return FeatureView(**self._registry.require()["views"][name])

    def end_time(self, name: str) -> datetime | None:
        """Return the time up to which a view is materialized, or None if it has no end time yet."""
        end = self._snapshot(name).properties().get("end_time")
        return end and datetime.fromisoformat(end)

    def read(self, name: str, *extra_columns: str) -> DataFrame:
        """Read a view's snapshot. ``extra_columns`` may include tie-breakers and the last run's ``action``."""
        view = self.view(name)
        return (
            self._snapshot(name)
            .read()
            .select(*view.keys, view.time, *view.features, *extra_columns)
        )

    def lookup(self, name: str, requests: DataFrame) -> DataFrame:
        """Left-join stored features onto batch or streaming requests. Unknown entities get nulls."""
        view = self.view(name)
        enriched = requests.join(apply_join_hint(self.read(name)), view.keys, "left")
        return enriched.select(*requests.columns, view.time, *view.features)

    def import_snapshot(self, name: str, snapshot: DataFrame, end: datetime) -> None:
        """Import a snapshot, with one row per entity, that was materialized externally up to ``end``."""
        view = self.view(name)
        rows = snapshot.select(
            *view.keys, view.time, *view.features, lit("inserted").alias("action")
        )
        self._snapshot(name).overwrite(rows, {"end_time": as_utc(end).isoformat()})

    def materialize_incremental(
        self,
        name: str,
        source: DataFrame,
        end: datetime,
        lookback: timedelta = timedelta(0),
    ) -> None:
        """Upsert each entity's latest row between the previous end time minus ``lookback`` and ``end``.

        The first run has no lower bound. The source is authoritative for the interval, so a source row
        replaces a stored row with the same event time. Only a strictly later stored row is retained.
        """
        view = self.view(name)
        end = as_utc(end)
        previous_end = self.end_time(name)
        rows = view.rows(source, previous_end and previous_end - lookback, end)
        candidates = filter_latest_candidates(
            rows, compute_time_ranges(rows, view.keys, view.time), view.keys, view.time
        )
        self._merge(
            view,
            candidates,
            [view.time, "is_new", *view.tiebreak],
            max(end, previous_end or end),
        )

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Upsert rows without time bounds, keeping the latest by time and tie-breakers regardless of batch order."""
        view = self.view(name)
        self._merge(
            view,
            view.rows(rows),
            [view.time, *view.tiebreak, "is_new"],
            self.end_time(name),
        )

    def _snapshot(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/views/{name}")

    def _merge(
        self,
        view: FeatureView,
        candidates: DataFrame,
        order: Sequence[str],
        end: datetime | None,
    ) -> None:
        snapshot = self._snapshot(view.name)
        batches = [candidates.withColumn("is_new", lit(True))]
        if snapshot.manifest():
            batches.append(
                snapshot.read().drop("action").withColumn("is_new", lit(False))
            )
        merged = latest_per_entity(
            union_batches(batches), view.keys, order, all_new=bool_and("is_new")
        )
        action = (
            when(col("all_new"), "inserted")
            .when(col("is_new"), "updated")
            .otherwise("kept")
        )
        rows = merged.withColumn("action", action).drop("is_new", "all_new")
        snapshot.overwrite(rows, {"end_time": end and end.isoformat()})
