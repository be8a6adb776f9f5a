"""Values offered by each report filter, over unfiltered data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_DIMENSIONS = ["location_name", "order_type", "daypart", "staff_id"]


def filter_options(sales: DataFrame, items: DataFrame) -> DataFrame:
    """(dimension, value) for every distinct non-NULL store, order type,
    daypart, cashier id and line category, sorted."""
    from_sales = sales.select(*SALES_DIMENSIONS).unpivot([], SALES_DIMENSIONS, "dimension", "value")
    from_items = items.select(F.lit("category").alias("dimension"), F.col("category").alias("value"))
    return (
        from_sales.unionByName(from_items)
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )
