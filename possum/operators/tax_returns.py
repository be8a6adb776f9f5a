"""Monthly sales tax returns, as filed and as known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions import store_key
from possum.operators import star
from possum.operators.kpis import MONEY_SUM

FILING_DAY = 20


def monthly_tax_returns(tickets: DataFrame, directory: DataFrame, filing_day: int = FILING_DAY) -> DataFrame:
    """Sales and tax per state and month on the filing day and now, and the tax still due.

    ``tickets`` are cleaned rows of all exports. A month is filed on
    ``filing_day`` of the next month (its last day, if it is shorter), from what
    had landed by the end of that day. The last version of a sale that lands on
    a day stands until the next one lands, so one pass tells for every version
    whether it stood on its own month's filing day, and whether it stands now.
    """
    landed = tickets.withColumn("landed_on", F.to_date("file_time"))
    versions = star.sales_rows(star.current_tickets(landed, ["sale_id", "landed_on"]), directory).select(
        "sale_id", F.to_date("_file_time").alias("landed_on"), "location_name", F.trunc("sale_date", "month").alias("month"),
        "subtotal", "discount_amount", "tax_amount", "voided", "refunded",
    )
    # Rows without a landing time come first, as they lose against all others.
    following = F.lead("landed_on").over(Window.partitionBy("sale_id").orderBy(F.asc_nulls_first("landed_on")))
    next_month = F.add_months("month", 1)
    filing = F.least(F.date_add(next_month, filing_day - 1), F.last_day(next_month))
    stood = F.coalesce(F.col("landed_on") <= filing, F.lit(False)) & F.coalesce(F.col("_next") > filing, F.lit(True))
    standing = versions.withColumn("_next", following).withColumns({"_filed": stood, "_now": F.col("_next").isNull()}).where("_filed or _now")

    sign = F.when(F.col("voided"), 0).when(F.col("refunded"), -1).otherwise(1)
    amounts = {"sales": sign * (F.col("subtotal") - F.col("discount_amount")), "tax": sign * F.col("tax_amount")}
    names = [f"{kind}_{when}" for when in ("filed", "now") for kind in amounts]
    sums = [
        F.sum(F.when(F.col(f"_{when}"), amount).otherwise(0)).alias(f"{kind}_{when}")
        for when in ("filed", "now") for kind, amount in amounts.items()
    ]
    by_store = standing.groupBy("location_name", "month").agg(*sums)
    states = directory.groupBy(store_key(F.col("location_name")).alias("_store")).agg(F.min_by("state", "store_code").alias("state"))
    return (
        by_store.join(states, F.lower("location_name") == F.col("_store"), "left")
        .groupBy("state", "month").agg(*[F.sum(n).cast(MONEY_SUM).alias(n) for n in names])
        .withColumn("tax_due", (F.col("tax_now") - F.col("tax_filed")).cast(MONEY_SUM))
    )
