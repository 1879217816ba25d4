"""Train, save, load and apply a random forest together with its feature encoder."""

import math
import threading
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from hazelot.models.features import (
    FEATURES,
    DEFAULT_FEATURE_CONFIG,
    FeatureEncoder,
    FeatureConfig,
    filter_accepted,
    filter_rejected,
    select_features,
)
from hazelot.operators.scaling import standardize
from hazelot.operators.tuning import repartition_if_small
from hazelot.session import materialize
from hazelot.sources.tables import ManifestStore

PRICE = "price"
REMAINING_LIFE = "remaining_useful_life"

# The prediction column for each target. Despite its name, predicted_car_age holds the remaining life.
PREDICTION_COLUMNS = {PRICE: "predicted_price", REMAINING_LIFE: "predicted_car_age"}

# Sorting by these columns sends adjacent rows down the same tree paths, which improves CPU cache locality.
_SIMILARITY_SORT_COLUMNS = (
    "car_age",
    *(feature for feature in FEATURES if feature != "car_age"),
)

_FEWEST_ROWS_PER_TASK = 1_200
_MAX_ROWS_PER_TASK = 2_000_000
# Tasks are added in multiples of 12, which is divisible by most core counts.
_TASKS_PER_STEP = 12

# MLlib caches a bootstrap count and node ids for every (example, tree) pair. Forests with more pairs than this
# are trained one at a time, since concurrent fits would evict each other's cached data.
LARGE_FOREST_PAIRS = 100_000_000
_LARGE_FOREST_LOCK = threading.Lock()


class NoTrainingCarsError(ValueError):
    """Raised when no car has both complete features and a non-null target."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``feature_subset`` is MLlib's ``featureSubsetStrategy``. With feature subsampling, MLlib stops splitting a node
    whenever the sampled features are constant, which significantly reduces accuracy on homogeneous fleets.
    """

    trees: int = 100
    max_depth: int = 10
    max_bins: int = 64
    feature_subset: str = "all"
    seed: int = 42


@dataclass(frozen=True)
class CarModel:
    """A fitted forest for ``target``, with the target's training mean and the encoder and settings used to train it."""

    target: str
    training_mean: float
    encoder: FeatureEncoder
    settings: ForestSettings
    forest: RandomForestRegressionModel

    @property
    def prediction(self) -> str:
        """The name of the column that `score` adds."""
        return PREDICTION_COLUMNS[self.target]

    def score(self, cars: DataFrame) -> DataFrame:
        """Encode a batch or streaming DataFrame of cars and add the prediction, which is null for rejected rows."""
        if cars.isStreaming:
            encoded_df = self.encoder.encode(cars)
        else:
            encoded_df = self.encoder.encode(
                repartition_if_small(cars), order=_SIMILARITY_SORT_COLUMNS
            )
        placeholder = array_repeat(lit(0.0), len(FEATURES))
        encoded_df = encoded_df.withColumn(
            "vector", array_to_vector(coalesce("features", placeholder))
        )
        prediction = when(col("rejection").isNull(), col("prediction"))
        return (
            self.forest.transform(encoded_df)
            .withColumn(self.prediction, prediction)
            .drop("vector", "prediction")
        )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``(vector, label)`` examples that can be reused to fit multiple forests.

    ``rows`` is the example count and ``mean`` the mean label; ``left_out`` holds rejected cars with their ``reason``.
    """

    target: str
    encoder: FeatureEncoder
    examples: DataFrame
    rows: int
    mean: float
    left_out: DataFrame

    def fit(self, settings: ForestSettings | None = None) -> CarModel:
        """Fit a random forest on the examples."""
        settings = settings or ForestSettings()
        cardinalities = self._categories()
        regressor = RandomForestRegressor(
            featuresCol="vector",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=max([settings.max_bins, *cardinalities.values()]),
            featureSubsetStrategy=settings.feature_subset,
            seed=settings.seed,
            # Cache each example's node id to avoid resending the trees to the executors at every level.
            cacheNodeIds=True,
        )
        examples = self.examples.withMetadata("vector", _vector_metadata(cardinalities))
        with (
            _LARGE_FOREST_LOCK
            if self.rows * settings.trees > LARGE_FOREST_PAIRS
            else nullcontext()
        ):
            return CarModel(
                self.target, self.mean, self.encoder, settings, regressor.fit(examples)
            )

    def _categories(self) -> dict[str, int]:
        """Return each indexed feature's cardinality. The trees treat its codes as unordered at any cardinality."""
        if not self.encoder.recipe.indexed:
            return {}
        cardinalities = {
            feature: size + 1 for feature, size in self.encoder.vocabulary.sizes.items()
        }
        for feature, count in cardinalities.items():
            if count > self.rows:
                raise ValueError(
                    f"{feature} has {count} codes, but MLlib needs a training car per code and there are {self.rows};"
                    " train on more cars, or train the standard model"
                )
        return cardinalities


def build_training_set(
    cars: DataFrame, encoder: FeatureEncoder, target: str
) -> TrainingSet:
    """Build training examples from the complete ``cars`` with a non-null target.

    Bootstrap sampling depends on partitioning and row order. Both are determined by the examples' values alone,
    so a seed gives the same forest on any cluster, and a retried task reads the same rows in the same order.
    """
    no_target_reason = when(isnull(target), f"no_{target}")
    validated_df = encoder.encode(cars).withColumn(
        "rejection", coalesce("rejection", no_target_reason)
    )
    # Scaled values compress poorly, so the features are scaled only after the last shuffle.
    unscaled_df = select_features(filter_accepted(validated_df), target)
    counts_df = materialize(
        unscaled_df.groupBy(
            *FEATURES, col(target).cast("double").alias("label")
        ).count()
    )
    row_count, label_sum = counts_df.agg(
        F.sum("count"), F.sum(col("label") * col("count"))
    ).first()
    if not row_count:
        raise NoTrainingCarsError(f"no car is complete and has a {target} to train on")

    num_tasks = get_training_task_count(row_count)
    # Salt each distinct example with up to one value per task, so heavily duplicated cars do not skew a partition.
    salted_df = counts_df.withColumn(
        "share", explode(sequence(lit(1), least("count", lit(num_tasks))))
    )
    partitioned_df = salted_df.repartition(num_tasks, *FEATURES, "label", "share")
    sorted_df = partitioned_df.sortWithinPartitions(*_SIMILARITY_SORT_COLUMNS, "label")
    exploded_df = sorted_df.withColumn(
        "copy", explode(sequence("share", "count", lit(num_tasks)))
    )
    scaled_df = (
        standardize(exploded_df, encoder.scaler) if encoder.scaler else exploded_df
    )
    vectors_df = scaled_df.select(
        array_to_vector(array(*FEATURES)).alias("vector"), "label"
    )
    return TrainingSet(
        target,
        encoder,
        materialize(vectors_df),
        row_count,
        label_sum / row_count,
        filter_rejected(validated_df, cars.columns),
    )


def get_training_task_count(rows: int) -> int:
    """Return the number of tasks to use for training on ``rows`` examples.

    Every task shuffles a histogram for every node of every tree, hundreds of megabytes regardless of its row
    count. Beyond the first 12, tasks are therefore added only when the existing ones reach their row limit.
    """
    if (
        num_tasks := math.ceil(math.sqrt(rows / _FEWEST_ROWS_PER_TASK))
    ) < _TASKS_PER_STEP:
        return num_tasks
    return _TASKS_PER_STEP * math.ceil(rows / (_TASKS_PER_STEP * _MAX_ROWS_PER_TASK))


def train_model(
    cars: DataFrame,
    target: str = PRICE,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    settings: ForestSettings | None = None,
) -> CarModel:
    """Fit an encoder and a forest for `PRICE` or `REMAINING_LIFE` on all usable ``cars``."""
    return build_training_set(cars, FeatureEncoder.fit(cars, recipe), target).fit(
        settings
    )


def save_model(
    model: CarModel, path: str, properties: Mapping[str, Any] | None = None
) -> None:
    """Publish the forest, vocabulary and scaler together at ``path``, replacing any previous model."""
    store = ManifestStore(model.encoder.vocabulary.codes.sparkSession, path)
    base_manifest = store.manifest()
    folder = store.new_folder(base_manifest)
    model.forest.save(f"{store.path}/{folder}/forest")
    store.publish(
        base_manifest,
        target=model.target,
        training_mean=model.training_mean,
        settings=asdict(model.settings),
        forest=f"{folder}/forest",
        encoder=model.encoder.write(store, folder),
        properties=properties or {},
    )


def load_model(spark: SparkSession, path: str) -> CarModel:
    """Load the latest model published at ``path``."""
    store = ManifestStore(spark, path)
    manifest = store.require()
    forest = RandomForestRegressionModel.load(f"{store.path}/{manifest['forest']}")
    encoder = FeatureEncoder.read(store, manifest["encoder"])
    settings = ForestSettings(**manifest.get("settings", {}))
    return CarModel(
        manifest["target"], manifest["training_mean"], encoder, settings, forest
    )


def load_model_settings(spark: SparkSession, path: str) -> ForestSettings:
    """Read the settings of the latest model published at ``path`` without loading its trees."""
    return ForestSettings(**ManifestStore(spark, path).require().get("settings", {}))


def _vector_metadata(cardinalities: Mapping[str, int]) -> dict[str, Any]:
    """Build the MLlib column metadata that names the features and marks the categorical ones."""
    attrs = [{"idx": index, "name": feature} for index, feature in enumerate(FEATURES)]
    nominal = [
        attr | {"num_vals": cardinalities[attr["name"]]}
        for attr in attrs
        if attr["name"] in cardinalities
    ]
    numeric = [attr for attr in attrs if attr["name"] not in cardinalities]
    attrs_by_type = (
        {"numeric": numeric, "nominal": nominal} if nominal else {"numeric": numeric}
    )
    return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(FEATURES)}}
