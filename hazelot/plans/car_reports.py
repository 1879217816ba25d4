"""Summary statistics on car listings, used as a baseline for checking predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, when

from hazelot.functions.cars import AS_OF_YEAR, car_age, price_per_mile
from hazelot.operators.ranking import approximate_quantiles, exact_median
from hazelot.session import materialize

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

BRAND_OVERVIEW = "brand string, cars bigint, mean_price double, predictions bigint, brand_code bigint, mean_predicted double"


def price_by_segment(cars: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Compute car count, mean and exact median price, and mean price per mile by brand, fuel type and age."""
    price, mileage = col("price"), col("mileage")
    segment = struct(
        "brand", "fuel_type", car_age(col("year"), as_of).alias("car_age")
    ).alias("segment")
    per_mile = when(mileage > 0, price_per_mile(price, mileage))
    by_price = materialize(
        cars.groupBy(segment, "price").agg(
            count("*").alias("cars"),
            F.sum(per_mile).alias("per_mile"),
            count(per_mile).alias("driven"),
        )
    )
    priced_count = when(price.isNotNull(), col("cars"))
    means = by_price.groupBy("segment").agg(
        F.sum("cars").alias("cars"),
        try_divide(
            F.sum(price.cast("double") * col("cars")), F.sum(priced_count)
        ).alias("mean_price"),
        try_divide(F.sum("per_mile"), F.sum("driven")).alias("mean_price_per_mile"),
    )
    medians = exact_median(
        by_price.filter(price.isNotNull()), "segment", "price", "cars"
    )
    return means.join(medians, "segment", "left").select(
        "segment.*",
        "cars",
        "mean_price",
        col("median").alias("median_price"),
        "mean_price_per_mile",
    )


def price_quantiles(cars: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per brand, model and year."""
    priced_cars = cars.filter(col("price").isNotNull())
    return approximate_quantiles(
        priced_cars, ["brand", "model", "year"], "price", PRICE_QUANTILES, "cars"
    )


def cars_by_file(cars: DataFrame) -> DataFrame:
    """Compute car count, mean price and maximum mileage per source file."""
    return cars.groupBy("file_name").agg(
        count("*").alias("cars"),
        avg("price").alias("mean_price"),
        F.max("mileage").alias("max_mileage"),
    )


def brand_overview(cars: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join listing and prediction statistics per brand. The result has the `BRAND_OVERVIEW` schema."""
    listing_stats = cars.groupBy("brand").agg(
        count("*").alias("cars"), avg("price").alias("mean_price")
    )
    prediction_stats = predictions.groupBy("brand_name").agg(
        count("*").alias("predictions"),
        F.max("brand").alias("brand_code"),
        avg("predicted_price").alias("mean_predicted"),
    )
    return listing_stats.join(
        prediction_stats.withColumnRenamed("brand_name", "brand"), "brand", "left"
    ).fillna({"predictions": 0})
