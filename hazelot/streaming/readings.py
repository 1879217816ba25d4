"""Streaming jobs that process raw readings.

Duplicate and late readings can arrive after any delay, so none of these jobs uses a watermark. Seen IDs
are retained indefinitely, which is why `build_session` stores streaming state on disk instead of the heap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from hazelot.functions.numbers import finite_or_null
from hazelot.plans.air_load import STATION_FEATURES
from hazelot.plans.air_readings import clean_readings, build_feature_rows
from hazelot.plans.feature_store import FeatureStore
from hazelot.sources.tables import Table
from hazelot.streaming.control import start


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``key``, regardless of how late duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every row. Each Arrow batch is deduplicated before the shuffle
    so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def load_deduplicated_readings(
    readings: DataFrame, table_folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate the readings, then append them to the Parquet table in ``table_folder``."""
    writer = deduplicate_stream(clean_readings(readings), "reading_id").writeStream
    return start(
        writer.format("parquet").option("path", table_folder), checkpoint, every
    )


def count_daily_categories(
    readings: DataFrame, counts: Table, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the reading count and maximum value per day and pollution category in ``counts``."""
    cleaned = clean_readings(readings).select(
        "reading_id", "date", "pm25_category", "pm25_value"
    )
    daily_stats = (
        deduplicate_stream(cleaned, "reading_id")
        .groupBy("date", "pm25_category")
        .agg(
            count("*").alias("readings"),
            F.max(finite_or_null(col("pm25_value"))).alias("max_value"),
        )
    )
    # The result is small (four rows per day), and overwriting it in full makes batch replays idempotent.
    writer = daily_stats.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: counts.overwrite(batch_df)
    )
    return start(writer, checkpoint, every)


def update_station_features(
    readings: DataFrame, store: FeatureStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert station features, publishing a snapshot per batch. A late reading never overwrites a newer one."""
    store.register(STATION_FEATURES)
    writer = readings.writeStream.foreachBatch(
        lambda batch_df, _: store.upsert(
            STATION_FEATURES.name, build_feature_rows(batch_df)
        )
    )
    return start(writer, checkpoint, every)
