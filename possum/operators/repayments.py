"""Money to give back or to ask about: sales rung up twice, and refunds against their original sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.operators.kpis import MONEY_SUM

DOUBLE_RING_MINUTES = 10
SLICE_MINUTES = 1440


def _same_cashier(one: F.Column, other: F.Column) -> F.Column:
    return F.coalesce((one == other) & (one != "unknown"), F.lit(False))


def double_rung_tickets(sales: DataFrame, lines: DataFrame, minutes: int = DOUBLE_RING_MINUTES) -> DataFrame:
    """Tickets that repeat the store, total and products of a ticket at most ``minutes`` before.

    Voided and refunded tickets, and those without a store or lines, are left
    out. Lines are summed per product, so their order and number don't matter.
    Times are UTC minutes, which no clock change moves.

    A best-selling single product makes most tickets of a busy store alike, so
    such a group is cut into slices of time. A ticket near the end of a slice
    is shown to the next one too, where it can only be a predecessor.
    """
    products = lines.where(F.col("sale_id").isNotNull()).groupBy("sale_id", "product_key").agg(F.sum("quantity").alias("quantity"))
    baskets = products.groupBy("sale_id").agg(F.sort_array(F.collect_list(F.struct("product_key", "quantity"))).alias("basket"))
    kept = sales.where(~F.col("voided") & ~F.col("refunded") & F.col("location_name").isNotNull()).select(
        "sale_id", "calendar_key", "location_name", F.col("sale_date").alias("date"), "total", "staff_key"
    )
    width = max(SLICE_MINUTES, minutes)
    own = F.floor(F.col("calendar_key") / width)
    later = F.floor((F.col("calendar_key") + minutes) / width)
    shown = kept.join(baskets, "sale_id").withColumn("slice", F.explode(F.array_distinct(F.array(own, later))))
    before = Window.partitionBy("location_name", "total", "basket", "slice").orderBy("calendar_key", "sale_id")
    previous = F.lag(F.struct("sale_id", "calendar_key", "staff_key")).over(before)
    apart = F.col("calendar_key") - F.col("previous.calendar_key")
    return shown.withColumn("previous", previous).where((F.col("slice") == own) & (apart <= minutes)).select(
        "sale_id", F.col("previous.sale_id").alias("previous_sale_id"), "location_name", "date", "total",
        apart.alias("minutes_apart"), _same_cashier(F.col("staff_key"), F.col("previous.staff_key")).alias("same_cashier"),
    )


def refund_reconciliation(sales: DataFrame) -> DataFrame:
    """What was paid for each refunded sale against what its refunds returned.

    Partial refunds add up. Refunds are summed per original and cashier before
    they meet the original, so a sale refunded without end stays one row per
    cashier. Refunds that name no ticket, or themselves, are left out.
    """
    refunds = (
        sales.where(F.col("refunded") & ~F.col("voided") & (F.col("original_sale_id") != F.col("sale_id")))
        .groupBy(F.col("original_sale_id").alias("sale_id"), F.col("staff_key").alias("refunder"))
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum(F.abs("total")).alias("returned"), F.max("sale_date").alias("last_refund"))
    )
    paid = F.when(F.col("voided") | (F.col("total") < 0), F.lit(0)).otherwise(F.col("total")).cast("decimal(18,4)")
    originals = sales.select("sale_id", "location_name", F.col("sale_date").alias("date"), paid.alias("paid"), "staff_key")
    own = F.when(_same_cashier(F.col("staff_key"), F.col("refunder")), F.col("refunds")).otherwise(0)
    returned = F.sum("returned").cast(MONEY_SUM)
    return (
        refunds.join(originals, "sale_id").groupBy("sale_id", "location_name", "date", "paid")
        .agg(
            F.sum("refunds").alias("refunds"), returned.alias("returned"), F.sum(own).alias("own_refunds"),
            F.max("last_refund").alias("last_refund"),
        )
        .select(
            "sale_id", "location_name", "date", "paid", "refunds", "returned",
            F.greatest(F.col("returned") - F.col("paid"), F.lit(0)).cast(MONEY_SUM).alias("excess"), "own_refunds", "last_refund",
        )
    )
