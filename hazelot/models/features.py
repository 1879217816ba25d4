"""Encode car records as the ten numeric features that the models use."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, least, when

from hazelot.functions.cars import (
    AS_OF_YEAR,
    LIFESPAN_YEARS,
    car_age,
    mileage_per_year,
    remaining_useful_life,
)
from hazelot.functions.numbers import is_finite
from hazelot.operators.encoding import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    code_column,
    fit_frequency_vocabulary,
    fit_vocabulary,
    has_unseen_label,
    label_encode,
)
from hazelot.operators.scaling import FeatureStats, Scaler, fit_scaler
from hazelot.sources.tables import ManifestStore

# The model's features in vector order, followed by the categorical and numeric subsets.
FEATURES = (
    "brand",
    "model",
    "car_age",
    "engine_size",
    "fuel_type",
    "transmission",
    "mileage",
    "mileage_per_year",
    "car_doors",
    "owner_count",
)
CATEGORICAL_FEATURES = ("brand", "model", "fuel_type", "transmission")
NUMERIC_FEATURES = tuple(
    feature for feature in FEATURES if feature not in CATEGORICAL_FEATURES
)

INCOMPLETE = "incomplete"
UNSEEN_LABEL = "unseen_label"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering options.

    By default labels are encoded alphabetically, mileage per year is rounded and all features are
    standardized. The ``indexed`` variant encodes labels by frequency, with an extra code for null and
    unseen labels, and skips rounding and scaling.
    """

    indexed: bool = False
    as_of: int = AS_OF_YEAR
    lifespan: int = LIFESPAN_YEARS

    def derive(self, cars: DataFrame) -> DataFrame:
        """Add ``car_age``, ``mileage_per_year`` and ``remaining_useful_life``."""
        age = car_age(col("year"), self.as_of)
        return cars.withColumns(
            {
                "car_age": age,
                "mileage_per_year": mileage_per_year(
                    col("mileage"), age, None if self.indexed else 2
                ),
                "remaining_useful_life": remaining_useful_life(age, self.lifespan),
            }
        )

    def is_complete(self) -> Column:
        """Check, after `derive`, that numeric features are finite and, unless ``indexed``, labels are non-null.

        A car of the model year after ``as_of`` has zero years of use and so no finite mileage per year.
        """
        numeric_checks = [
            is_finite(col(name).cast("double")).eqNullSafe(True)
            for name in NUMERIC_FEATURES
        ]
        label_checks = (
            []
            if self.indexed
            else [col(name).isNotNull() for name in CATEGORICAL_FEATURES]
        )
        return least(*numeric_checks, *label_checks)

    def complete_cars(self, cars: DataFrame) -> DataFrame:
        """Add the derived features to ``cars`` and drop incomplete rows."""
        return self.derive(cars).filter(self.is_complete())


DEFAULT_FEATURE_CONFIG = FeatureConfig()
INDEXED_FEATURE_CONFIG = FeatureConfig(indexed=True)


def feature_value(feature: str) -> Column:
    """Return the unscaled value of ``feature`` for a label-encoded row."""
    return col(
        code_column(feature) if feature in CATEGORICAL_FEATURES else feature
    ).cast("double")


def select_features(encoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ten unscaled features of label-encoded cars in vector order, followed by ``extra_columns``."""
    return encoded_df.select(
        *(feature_value(feature).alias(feature) for feature in FEATURES), *extra_columns
    )


def assemble_features(scaler: Scaler | None) -> Column:
    """Assemble a label-encoded row's features into an array, standardized if a ``scaler`` is given."""
    values = {feature: feature_value(feature) for feature in FEATURES}
    return array(
        *(
            scaler[name].standardize(value) if scaler else value
            for name, value in values.items()
        )
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature config with its fitted vocabulary and scaler."""

    recipe: FeatureConfig
    vocabulary: Vocabulary
    scaler: Scaler | None

    @classmethod
    def fit(
        cls, cars: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
    ) -> Self:
        """Fit the vocabulary on all ``cars`` and the scaler on the complete ones. Prices are not used."""
        if recipe.indexed:
            return cls(
                recipe, fit_frequency_vocabulary(cars, CATEGORICAL_FEATURES), None
            )
        vocabulary = fit_vocabulary(cars, CATEGORICAL_FEATURES)
        encoded_df = label_encode(recipe.complete_cars(cars), vocabulary)
        return cls(
            recipe, vocabulary, fit_scaler(select_features(encoded_df), FEATURES)
        )

    def encode(self, cars: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Add derived columns, label codes and ``features``. Invalid rows get null features and a ``rejection`` reason.

        Each partition is sorted by the features named in ``order``, before ``features`` makes its rows wider.
        """
        encoded_df = label_encode(
            self.recipe.derive(cars),
            self.vocabulary,
            "extra" if self.recipe.indexed else "null",
        )
        rejection = when(~self.recipe.is_complete(), INCOMPLETE).when(
            has_unseen_label(CATEGORICAL_FEATURES), UNSEEN_LABEL
        )
        features = when(col("rejection").isNull(), assemble_features(self.scaler))
        validated_df = encoded_df.withColumn("rejection", rejection)
        if order:
            validated_df = validated_df.sortWithinPartitions(*map(feature_value, order))
        return validated_df.withColumn("features", features)

    def save(self, path: str) -> None:
        """Publish a standalone encoder at ``path``, replacing any previous version."""
        store = ManifestStore(self.vocabulary.codes.sparkSession, path)
        base_manifest = store.manifest()
        store.publish(
            base_manifest, encoder=self.write(store, store.new_folder(base_manifest))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the encoder published at ``path``, either standalone or as part of a model."""
        store = ManifestStore(spark, path)
        return cls.read(store, store.require()["encoder"])

    def write(self, store: ManifestStore, folder: str) -> dict[str, Any]:
        """Write the label codes to an unpublished ``folder`` and return the encoder's manifest entry."""
        self.vocabulary.codes.write.parquet(f"{store.path}/{folder}/codes")
        return {
            "recipe": asdict(self.recipe),
            "codes": f"{folder}/codes",
            "sizes": self.vocabulary.sizes,
            "size_bytes": self.vocabulary.size_bytes,
            "scaler": self.scaler
            and {feature: asdict(stats) for feature, stats in self.scaler.items()},
        }

    @classmethod
    def read(cls, store: ManifestStore, entry: dict[str, Any]) -> Self:
        """Restore an encoder from its manifest ``entry``."""
        codes_df = store.scan([entry["codes"]], VOCABULARY_SCHEMA)
        scaler = entry["scaler"] and {
            feature: FeatureStats(**stats) for feature, stats in entry["scaler"].items()
        }
        return cls(
            FeatureConfig(**entry["recipe"]),
            Vocabulary(codes_df, entry["sizes"], entry["size_bytes"]),
            scaler,
        )


def filter_accepted(encoded_df: DataFrame) -> DataFrame:
    """Return the encoded or scored cars that were not rejected."""
    return encoded_df.filter(col("rejection").isNull())


def filter_rejected(encoded_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the rejected cars with their original ``columns`` and the rejection ``reason``."""
    return encoded_df.filter(col("rejection").isNotNull()).select(
        *columns, col("rejection").alias("reason")
    )
