"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): each
task builds a small sketch per group and only sketches are shuffled, so a
group holding a third of all rows costs no more shuffle than any other.
Below a few thousand distinct values the sketch keeps exact coupons, so
small counts come back exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions import clean_text

# Sketch sizes (log2 of HLL buckets): relative standard error about 0.4% and
# 0.8%, far inside the 3% and 5% error budgets.
TICKET_SKETCH_LG_K = 16
PRODUCT_SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct(df: DataFrame, keys: list[str], value: str, lg_k: int, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("long").alias(name)
    )


def approx_daily_tickets(timed_tickets: DataFrame) -> DataFrame:
    """Approximate distinct tickets per store and local date over raw cleaned rows."""
    return approx_distinct(timed_tickets, ["location_name", "date"], "sale_id", TICKET_SKETCH_LG_K, "tickets")


def approx_distinct_products(items: DataFrame) -> DataFrame:
    """Approximate distinct products per store and month over non-voided lines."""
    lines = items.where((F.col("voided") == F.lit(False)) & F.col("location_name").isNotNull()).withColumn(
        "month", F.trunc("date", "month")
    )
    return approx_distinct(lines, ["location_name", "month"], "product_key", PRODUCT_SKETCH_LG_K, "products")


def approx_ticket_value_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of ticket total per store.

    ``percentile_approx`` returns observed totals with rank error at most
    n / accuracy, well inside 1% of the store's ticket count.
    """
    tickets = sales.where(~F.col("voided") & ~F.col("refunded") & F.col("location_name").isNotNull())
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return tickets.groupBy("location_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location_name",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_products(raw_lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding more than ``share`` of all exported line rows, repeats included.

    A product is the cleaned product id, or the cleaned name when the id is
    missing. Counting per product is a partial aggregate: each task sends one
    row per product it saw, so the hot SKU is combined map-side. The counts
    are exact, which is inside any error budget of an approximate count.
    """
    name = clean_text(F.col("product_name").cast("string"))
    product = F.coalesce(clean_text(F.col("product_id").cast("string")), F.coalesce(name, F.lit("")))
    lines = raw_lines.select(product.alias("product_id"))
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.where(F.col("lines") > F.lit(share) * F.col("_n")).select(
        F.col("product_id").alias("product"),
        "lines",
        (F.col("lines") / F.col("_n")).alias("share"),
    )
