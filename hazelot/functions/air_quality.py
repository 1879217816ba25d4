"""Column expressions for PM2.5 pollution categories."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, when

# Exclusive upper bound on the colour ID per category. IDs at or above the last bound get the highest category.
CATEGORY_LIMITS = {"Very Low": 2, "Moderate": 3, "High": 4}
HIGHEST_CATEGORY = "Very High"


def pm25_category(
    color_id: Column, missing_label: str | None = HIGHEST_CATEGORY
) -> Column:
    """Map a colour ID to its category. Null and NaN map to ``missing_label``, by default the highest category."""
    category = when(color_id.isNull() | isnan(color_id), lit(missing_label))
    for label, upper_bound in CATEGORY_LIMITS.items():
        category = category.when(color_id < upper_bound, label)
    return category.otherwise(HIGHEST_CATEGORY)


def is_measured_very_high(color_id: Column) -> Column:
    """Check whether the colour ID is in the highest category, without defaulting nulls to that category."""
    return color_id >= max(CATEGORY_LIMITS.values())
