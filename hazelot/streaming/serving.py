"""Streaming feature lookups and model scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazelot.models.forest import load_model
from hazelot.plans.car_models import scoring_status
from hazelot.plans.feature_store import FeatureStore
from hazelot.streaming.control import start


def enrich_requests(
    requests: DataFrame,
    store: FeatureStore,
    view: str,
    table_folder: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich requests with entity features from the snapshot at query start, and append them to a Parquet table."""
    writer = (
        store.lookup(view, requests)
        .writeStream.format("parquet")
        .option("path", table_folder)
    )
    return start(writer, checkpoint, every)


def score_cars(
    cars: DataFrame,
    model_folder: str,
    table_folder: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each car with its prediction to a Parquet table partitioned by ``status``.

    The status is 'scored', or the reason why the saved model cannot score the car. Predictions and
    rejected records share one sink, so they are committed together.
    """
    model = load_model(cars.sparkSession, model_folder)
    scored = model.score(cars).select(*cars.columns, model.prediction, scoring_status())
    writer = (
        scored.writeStream.partitionBy("status")
        .format("parquet")
        .option("path", table_folder)
    )
    return start(writer, checkpoint, every)
