"""Queries on car listings: price statistics, derived features, label encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelot.functions.cars import price_per_mile
from hazelot.models.features import (
    FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    DEFAULT_FEATURE_CONFIG,
    FeatureEncoder,
    filter_accepted,
    select_features,
)
from hazelot.operators import encoding, scaling
from hazelot.plans import car_reports
from hazelot.plans.workspace import Workspace
from hazelot.queries.dataset import read_table

PRICE_BY_SEGMENT_SQL = """
SELECT brand, fuel_type, 2025 - year AS car_age, count(*) AS cars, avg(price) AS mean_price,
       median(price::DOUBLE) AS median_price, avg(price / mileage) FILTER (mileage > 0) AS mean_price_per_mile
FROM car_listings GROUP BY ALL
"""


def price_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and price-per-mile statistics per brand, fuel type and car age."""
    return car_reports.price_by_segment(_load_listings(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per brand, model and year."""
    return car_reports.price_quantiles(_load_listings(spark, data_dir))


_AGE_AND_USAGE_SQL = """
2025 - year AS car_age,
CASE WHEN year = 2026 THEN sign(mileage) * 'inf'::DOUBLE
     ELSE round_even(mileage / (2026 - year) * 100, 0) / 100 END AS mileage_per_year
"""

DERIVED_FEATURES_SQL = f"""
SELECT car_id, CASE WHEN mileage = 0 THEN sign(price) * 'inf'::DOUBLE ELSE price / mileage END AS price_per_mile,
       {_AGE_AND_USAGE_SQL}, CASE WHEN year < 2005 THEN 0 ELSE year - 2005 END AS remaining_useful_life
FROM car_listings
"""


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each car's price per mile, age, mileage per year and remaining useful life."""
    price_per_mile_col = price_per_mile(col("price"), col("mileage")).alias(
        "price_per_mile"
    )
    cars = DEFAULT_FEATURE_CONFIG.derive(_load_listings(spark, data_dir))
    return cars.select(
        "car_id",
        price_per_mile_col,
        "car_age",
        "mileage_per_year",
        "remaining_useful_life",
    )


_LISTING_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name} AS label FROM car_listings"
    for name in CATEGORICAL_FEATURES
)

VOCABULARY_SQL = f"""
SELECT feature, label, row_number() OVER (PARTITION BY feature ORDER BY label) - 1 AS code
FROM (SELECT DISTINCT * FROM ({_LISTING_LABELS_SQL}) WHERE label IS NOT NULL)
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label codes for the four categorical features, assigned in alphabetical order."""
    return encoding.fit_vocabulary(
        _load_listings(spark, data_dir), CATEGORICAL_FEATURES
    ).codes.drop("rows")


FREQUENCY_VOCABULARY_SQL = f"""
SELECT feature, label, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1 AS code,
       count(*) AS cars
FROM ({_LISTING_LABELS_SQL}) WHERE label IS NOT NULL GROUP BY feature, label
UNION ALL
SELECT feature, NULL, count(DISTINCT label), count(*) FILTER (label IS NULL) FROM ({_LISTING_LABELS_SQL}) GROUP BY feature
"""


def frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label codes assigned by descending frequency, with one extra code for null and unseen labels."""
    vocab = encoding.fit_frequency_vocabulary(
        _load_listings(spark, data_dir), CATEGORICAL_FEATURES
    )
    return vocab.codes.withColumnRenamed("rows", "cars")


_LABEL_CODES_SQL = ", ".join(
    f"(SELECT code FROM ({VOCABULARY_SQL}) WHERE feature = '{name}' AND label = cars.{name}) AS {name}_code"
    for name in CATEGORICAL_FEATURES
)

ENCODED_LABELS_SQL = f"""
SELECT inquiry_id, {", ".join(f"{name}_code AS {name}" for name in CATEGORICAL_FEATURES)},
       CASE WHEN brand_code IS NOT NULL THEN coded.brand END AS brand_name,
       CASE WHEN model_code IS NOT NULL THEN coded.model END AS model_name,
       {" OR ".join(f"(coded.{name} IS NOT NULL AND {name}_code IS NULL)" for name in CATEGORICAL_FEATURES)} AS unseen
FROM (SELECT *, {_LABEL_CODES_SQL} FROM car_inquiries cars) coded
"""


def encoded_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Label-encode inquiries with the listings' vocabulary, then decode brand and model.

    If ``strict`` is set, unseen labels raise an error.
    """
    vocab = encoding.fit_vocabulary(
        _load_listings(spark, data_dir), CATEGORICAL_FEATURES
    )
    encoded_df = encoding.label_encode(
        _load_inquiries(spark, data_dir), vocab, "error" if strict else "null"
    )
    return encoding.label_decode(encoded_df, vocab, ["brand", "model"]).select(
        "inquiry_id",
        *(col(encoding.code_column(name)).alias(name) for name in CATEGORICAL_FEATURES),
        "brand_name",
        "model_name",
        encoding.has_unseen_label(CATEGORICAL_FEATURES).alias("unseen"),
    )


UNSEEN_LABELS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {name} AS label, count(*) AS inquiries, min(inquiry_id) AS first_inquiry_id,
           count(*) / (SELECT count(*) FROM car_inquiries) AS share
    FROM car_inquiries ANTI JOIN car_listings USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in CATEGORICAL_FEATURES)


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inquiry labels that are absent from the listings and would fail strict scoring."""
    known_labels = encoding.unpivot_labels(
        _load_listings(spark, data_dir), CATEGORICAL_FEATURES
    )
    unseen_df = encoding.find_unseen_labels(
        _load_inquiries(spark, data_dir),
        known_labels,
        CATEGORICAL_FEATURES,
        "inquiry_id",
    )
    return unseen_df.withColumnsRenamed(
        {"rows": "inquiries", "first_id": "first_inquiry_id"}
    )


_IS_COMPLETE_SQL = f"""
{" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)} AND isfinite(engine_size) AND year <> 2026
"""
_FEATURE_COLUMNS_SQL = ", ".join(
    f"{name}_code" if name in CATEGORICAL_FEATURES else name for name in FEATURES
)
_FEATURE_VALUES_SQL = f"""
unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)}))::INT AS position,
unnest([{_FEATURE_COLUMNS_SQL}]::DOUBLE[]) AS value
"""
_LISTING_VALUES_SQL = f"""
SELECT car_id, price, {_FEATURE_VALUES_SQL}
FROM (SELECT *, {_AGE_AND_USAGE_SQL}, {_LABEL_CODES_SQL} FROM car_listings cars) WHERE {_IS_COMPLETE_SQL}
"""
_INQUIRY_VALUES_SQL = f"""
SELECT inquiry_id, {_FEATURE_VALUES_SQL}
FROM (SELECT *, {_AGE_AND_USAGE_SQL}, {_LABEL_CODES_SQL} FROM car_inquiries cars) WHERE {_IS_COMPLETE_SQL}
"""

SCALER_SQL = f"""
SELECT feature, position, count(*) AS cars, avg(value) AS mean, stddev_pop(value) AS std,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM ({_LISTING_VALUES_SQL}) GROUP BY feature, position
"""


def scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the ten model features over the complete listings."""
    cars = _load_listings(spark, data_dir)
    encoded_df = encoding.label_encode(
        DEFAULT_FEATURE_CONFIG.complete_cars(cars),
        encoding.fit_vocabulary(cars, CATEGORICAL_FEATURES),
    )
    feature_stats = scaling.describe_features(select_features(encoded_df), FEATURES)
    return feature_stats.select(
        "feature", "position", col("rows").alias("cars"), "mean", "std", "scale"
    )


FEATURE_MATRIX_SQL = f"""
SELECT car_id, list((value - mean) / scale ORDER BY position) AS features, price
FROM ({_LISTING_VALUES_SQL}) JOIN ({SCALER_SQL}) USING (feature, position) GROUP BY car_id, price
"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized feature vector and price of each complete listing."""
    cars = _load_listings(spark, data_dir)
    return filter_accepted(FeatureEncoder.fit(cars).encode(cars)).select(
        "car_id", "features", "price"
    )


SAVED_FEATURES_APPLIED_SQL = f"""
SELECT inquiry_id, list((value - mean) / scale ORDER BY position) AS features
FROM ({_INQUIRY_VALUES_SQL}) JOIN ({SCALER_SQL}) USING (feature, position)
GROUP BY inquiry_id HAVING count(value) = count(*)
"""


def saved_features_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload an encoder fitted on the listings, then use it to build the inquiries' feature vectors."""
    encoder_dir = Workspace.scratch(spark).model("encoder")
    FeatureEncoder.fit(_load_listings(spark, data_dir)).save(encoder_dir)
    encoded_df = FeatureEncoder.load(spark, encoder_dir).encode(
        _load_inquiries(spark, data_dir)
    )
    return filter_accepted(encoded_df).select("inquiry_id", "features")


FEATURE_DRIFT_SQL = f"""
SELECT feature, train_mean, train_std, avg(value) AS new_mean,
       (avg(value) - train_mean) / CASE WHEN low = high THEN 1 ELSE train_std END AS shift,
       count(*) FILTER (value NOT BETWEEN low AND high) AS outside_range
FROM (SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_std, min(value) AS low, max(value) AS high
      FROM ({_LISTING_VALUES_SQL}) WHERE feature IN {NUMERIC_FEATURES} GROUP BY feature)
LEFT JOIN ({_INQUIRY_VALUES_SQL}) USING (feature)
GROUP BY feature, train_mean, train_std, low, high
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature in the inquiries relative to the listings."""
    fitted_scaler = scaling.fit_scaler(
        DEFAULT_FEATURE_CONFIG.complete_cars(_load_listings(spark, data_dir)),
        NUMERIC_FEATURES,
    )
    return scaling.compute_feature_drift(
        DEFAULT_FEATURE_CONFIG.complete_cars(_load_inquiries(spark, data_dir)),
        fitted_scaler,
    )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def _load_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_inquiries")
