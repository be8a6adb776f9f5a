"""How reported store-day sales changed while exports kept landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.operators import star
from possum.operators.kpis import MONEY_SUM


def sales_restatements(tickets: DataFrame, directory: DataFrame) -> DataFrame:
    """One row for each day on which a store-day's tickets or net sales became different.

    ``tickets`` are cleaned rows of all exports. The last version of a sale
    that lands on a day replaces the version before it: it adds to its own
    store-day and takes the old amounts from the old one, which may be another.
    A store-day's values are the running sums of these changes.
    """
    landed = tickets.where(F.col("file_time").isNotNull()).withColumn("landed_on", F.to_date("file_time"))
    versions = star.sales_rows(star.current_tickets(landed, ["sale_id", "landed_on"]), directory).select(
        "sale_id", F.to_date("_file_time").alias("landed_on"), "location_name", F.col("sale_date").alias("date"),
        F.when(F.col("voided"), F.lit(0)).otherwise(F.col("total")).cast("decimal(18,4)").alias("net"),
    )
    following = F.lead("landed_on").over(Window.partitionBy("sale_id").orderBy("landed_on"))
    added = F.struct("landed_on", F.lit(1).alias("tickets"), F.col("net").alias("net"))
    replaced = F.struct(F.col("_next").alias("landed_on"), F.lit(-1).alias("tickets"), (-F.col("net")).alias("net"))
    changes = (
        versions.withColumn("_next", following)
        .select("location_name", "date", F.explode(F.array(added, replaced)).alias("change"))
        .where(F.col("change.landed_on").isNotNull())
        .groupBy("location_name", "date", "change.landed_on")
        .agg(F.sum("change.tickets").alias("_tickets"), F.sum("change.net").cast(MONEY_SUM).alias("net_change"))
        .where((F.col("_tickets") != 0) | (F.col("net_change") != 0))
    )
    so_far = Window.partitionBy("location_name", "date").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "location_name", "date", "landed_on", F.sum("_tickets").over(so_far).alias("tickets"),
        F.sum("net_change").over(so_far).cast(MONEY_SUM).alias("net_sales"), "net_change",
    )
