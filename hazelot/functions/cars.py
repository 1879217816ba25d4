"""Features derived from a car's price, mileage and model year."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_subtract, when

from hazelot.functions.numbers import divide, round_half_even

# Reference year for computing car age, and the expected lifespan of a car in years.
AS_OF_YEAR = 2025
LIFESPAN_YEARS = 20


def price_per_mile(price: Column, mileage: Column) -> Column:
    """Divide price by mileage without rounding. Zero mileage gives infinity, or NaN if the price is also zero."""
    return divide(price, mileage)


def car_age(year: Column, as_of: int = AS_OF_YEAR) -> Column:
    """Return the age in years, which is negative for model years after ``as_of``."""
    return try_subtract(lit(as_of), year)


def mileage_per_year(mileage: Column, age: Column, digits: int | None = 2) -> Column:
    """Return the average annual mileage, counting the model year. Skip rounding if ``digits`` is None."""
    annual_mileage = divide(mileage, age.cast("double") + 1)
    return annual_mileage if digits is None else round_half_even(annual_mileage, digits)


def remaining_useful_life(age: Column, lifespan: int = LIFESPAN_YEARS) -> Column:
    """Return the remaining lifespan in years, floored at 0, or null if ``age`` is null."""
    return when(age > lifespan, 0).otherwise(try_subtract(lit(lifespan), age))
