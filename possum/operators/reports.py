"""Report tables over the enriched views and the filtered window.

Every report is a grouped aggregate (partial aggregation before the shuffle)
or a small ranking on top of one. Exact medians and cumulative shares run on
already-aggregated rows (one per date or category), never on raw tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.operators.kpis import MONEY_SUM, ratio

SPIKE_FACTOR = 2.0
TOP_N = 10
PARETO_CORE_SHARE = 0.8


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def net_of(condition: F.Column | None = None) -> F.Column:
    """Sum of total over non-voided tickets (refunds already negative), 0 if none."""
    live = ~F.col("voided") if condition is None else (condition & ~F.col("voided"))
    return F.coalesce(F.sum(F.when(live, F.col("total"))), _zero())


def with_global(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row through a broadcast equi-join."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


# -- filtered-window reports -------------------------------------------------
def tender_mix(sales: DataFrame) -> DataFrame:
    """Tickets per non-NULL order type (voids and refunds included)."""
    return (
        sales.where(F.col("order_type").isNotNull())
        .groupBy("order_type")
        .agg(F.count("sale_id").alias("tickets"))
        .orderBy("order_type")
    )


def daily_exceptions(sales: DataFrame) -> DataFrame:
    """Per local date: tickets, voids, refunds and their rates."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count("sale_id").alias("tickets"),
            F.count_if(F.col("voided")).alias("voids"),
            F.count_if(F.col("refunded")).alias("refunds"),
        )
        .withColumn("void_rate", ratio(F.col("voids"), F.col("tickets")))
        .withColumn("refund_rate", ratio(F.col("refunds"), F.col("tickets")))
        .orderBy("date")
    )


def exception_spikes(daily: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Flag days whose rate is strictly above ``factor`` times the exact median day."""
    medians = daily.agg(
        F.median("void_rate").alias("_void_median"), F.median("refund_rate").alias("_refund_median")
    )
    return (
        with_global(daily, medians)
        .withColumn("void_spike", F.col("void_rate") > factor * F.col("_void_median"))
        .withColumn("refund_spike", F.col("refund_rate") > factor * F.col("_refund_median"))
        .select("date", "tickets", "voids", "refunds", "void_rate", "refund_rate", "void_spike", "refund_spike")
        .orderBy("date")
    )


def hourly_activity(sales: DataFrame) -> DataFrame:
    """Per local hour: tickets, voids and discounted tickets."""
    return (
        sales.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count("sale_id").alias("tickets"),
            F.count_if(F.col("voided")).alias("voids"),
            F.count_if(F.col("discount_rate") > 0).alias("discounts"),
        )
        .orderBy("hour")
    )


def hourly_activity_long(hourly: DataFrame) -> DataFrame:
    """One row per hour and metric."""
    return hourly.unpivot("hour", ["tickets", "voids", "discounts"], "metric", "count")


def product_movers(lines: DataFrame) -> DataFrame:
    """Line sales (before discount) and units per cleaned product name and category."""
    return (
        lines.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_name", "category")
        .agg(
            F.coalesce(F.sum("total"), _zero()).alias("net_sales"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        )
    )


def top_movers(movers: DataFrame, n: int = TOP_N) -> DataFrame:
    return movers.orderBy(F.desc("net_sales"), "product_name", "category").limit(n)


def bottom_movers(movers: DataFrame, n: int = TOP_N) -> DataFrame:
    return movers.orderBy(F.asc("net_sales"), "product_name", "category").limit(n)


def top_promotions(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Promotions ranked by total line discount on non-voided tickets."""
    return (
        lines.where(F.col("promo_name").isNotNull())
        .groupBy("promo_name")
        .agg(
            F.coalesce(F.sum("discount"), _zero()).alias("discount_total"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy(F.desc("discount_total"), "promo_name")
        .limit(n)
    )


def product_margin(lines: DataFrame) -> DataFrame:
    """Margin dollars per product over lines with a known unit cost.

    Lines without cost are left out of the margin, never counted as free.
    """
    costed = F.col("unit_cost").isNotNull()
    margin = F.col("total") - F.col("discount") - F.col("quantity") * F.col("unit_cost")
    return (
        lines.where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
        .groupBy("product_name", "category")
        .agg(
            F.coalesce(F.sum("total"), _zero()).alias("net_sales"),
            F.count_if(costed).alias("costed_lines"),
            F.sum(F.when(costed, margin)).alias("margin"),
        )
        .select("product_name", "category", "net_sales", "costed_lines", F.col("margin").cast("decimal(38,4)"))
    )


def category_pareto(movers: DataFrame, core_share: float = PARETO_CORE_SHARE) -> DataFrame:
    """Category share of product sales, cumulative share by rank and the 80/20 core.

    Runs on one row per category, so the global ranking window is tiny.
    """
    cats = movers.groupBy("category").agg(F.sum("net_sales").cast("decimal(28,4)").alias("net_sales"))
    total = cats.agg(F.sum("net_sales").alias("_total"))
    ranked = Window.orderBy(F.desc("net_sales"), F.asc("category"))
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.col("net_sales").cast("double") / F.col("_total").cast("double")
    out = (
        with_global(cats, total)
        .where(F.col("_total") != 0)
        .withColumn("share", share)
        .withColumn("rank", F.row_number().over(ranked))
        .withColumn("cum_share", F.sum("share").over(running))
        .withColumn("core", F.coalesce(F.lag("cum_share").over(ranked), F.lit(0.0)) < core_share)
    )
    return out.select("category", "net_sales", "share", "cum_share", "rank", "core").orderBy("rank")


def customer_type_mix(sales: DataFrame) -> DataFrame:
    """Tickets and net sales per cleaned customer type, NULL as its own row."""
    return sales.groupBy("customer_type").agg(
        F.count("sale_id").alias("tickets"), net_of().alias("net_sales")
    )


def tax_totals(sales: DataFrame) -> DataFrame:
    """Signed tax sums over non-voided tickets: refunds subtract."""
    live = sales.where(~F.col("voided"))
    sign = F.when(F.col("refunded"), F.lit(-1)).otherwise(F.lit(1))
    return live.agg(
        F.coalesce(F.sum(sign * F.col("tax_amount")), _zero()).alias("tax_amount"),
        F.sum(sign * F.col("excise_tax")).alias("excise_tax"),
        F.sum(sign * F.col("local_tax")).alias("local_tax"),
        F.sum(sign * F.col("state_tax")).alias("state_tax"),
        F.count_if(
            F.col("excise_tax").isNotNull() & F.col("local_tax").isNotNull() & F.col("state_tax").isNotNull()
        ).alias("tickets_with_parts"),
    ).select(
        F.col("tax_amount").cast(MONEY_SUM),
        F.col("excise_tax").cast(MONEY_SUM),
        F.col("local_tax").cast(MONEY_SUM),
        F.col("state_tax").cast(MONEY_SUM),
        "tickets_with_parts",
    )


# -- whole-history reports ---------------------------------------------------
def compliance_issues(sales: DataFrame) -> DataFrame:
    """(sale_id, issue) for negative totals, broken tax arithmetic and orphan refunds."""
    cols = ["sale_id", "location_name", "date", "total"]
    negative = sales.where((F.col("total") < 0) & ~F.col("refunded")).select(
        F.lit("negative_total").alias("issue"), *cols
    )
    expected = F.abs(F.col("subtotal") - F.col("discount_amount") + F.col("tax_amount"))
    mismatch = sales.where(F.abs(F.abs(F.col("total")) - expected) > F.lit(0.01)).select(
        F.lit("tax_mismatch").alias("issue"), *cols
    )
    refunds = sales.where(F.col("refunded") & F.col("original_sale_id").isNotNull())
    known = sales.select(F.col("sale_id").alias("original_sale_id"))
    orphans = refunds.join(known, "original_sale_id", "left_anti").select(
        F.lit("orphan_refund").alias("issue"), *cols
    )
    return negative.unionByName(mismatch).unionByName(orphans).select(
        "sale_id", "issue", "location_name", "date", "total"
    )


def _store_day_stack(sales: DataFrame, items: DataFrame) -> DataFrame:
    tickets = sales.select(
        "location_name", "date", F.lit(True).alias("_is_ticket"), "sale_id", "total", "subtotal",
        "discount_amount", "number_of_items", "voided", "refunded",
        F.lit(None).cast("int").alias("quantity"),
    )
    matched = items.where(F.col("voided").isNotNull()).select(
        "location_name", "date", F.lit(False).alias("_is_ticket"), "quantity"
    )
    return tickets.unionByName(matched, allowMissingColumns=True)


def store_day_kpis(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Daily KPI table per store (NULL store is its own group).

    Tickets and their matched lines are stacked and grouped once by
    (store, date); no join between ticket and line aggregates.
    """
    t = F.col("_is_ticket")
    agg = (
        _store_day_stack(sales, items)
        .groupBy("location_name", "date")
        .agg(
            F.coalesce(F.sum(F.when(t & ~F.col("voided"), F.col("total"))), _zero()).alias("net_sales"),
            F.count_if(t).alias("tickets"),
            F.coalesce(F.sum(F.when(~t, F.col("quantity"))), F.lit(0)).cast("long").alias("_line_items"),
            F.coalesce(F.sum(F.when(t & ~F.col("voided"), F.col("number_of_items"))), F.lit(0)).cast("long").alias("_ticket_items"),
            F.sum(F.when(t, F.col("discount_amount"))).alias("_discount"),
            F.sum(F.when(t, F.col("subtotal"))).alias("_subtotal"),
            F.count_if(t & F.col("voided")).alias("voids"),
            F.count_if(t & F.col("refunded")).alias("refunds"),
        )
        .where(F.col("tickets") > 0)
    )
    items_col = F.when(F.col("_line_items") == 0, F.col("_ticket_items")).otherwise(F.col("_line_items"))
    return agg.select(
        "location_name", "date", "net_sales", "tickets", items_col.alias("items"),
        ratio(F.col("net_sales"), F.col("tickets")).alias("aov"),
        ratio(F.col("_discount"), F.col("_subtotal")).alias("discount_rate"),
        "voids", "refunds",
    )


def store_day_counts(sales: DataFrame) -> DataFrame:
    """Tickets, voids and refunds per store and date, from tickets alone."""
    return sales.groupBy("location_name", "date").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if("voided").alias("voids"), F.count_if("refunded").alias("refunds")
    )


def store_week_over_week(sales: DataFrame) -> DataFrame:
    """Each store's Monday-to-Sunday net sales against the week before."""
    weekly = (
        sales.where(F.col("location_name").isNotNull())
        .withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
        .groupBy("location_name", "week_start")
        .agg(net_of().alias("net_sales"))
    )
    prior = weekly.select(
        "location_name",
        F.date_add(F.col("week_start"), 7).alias("week_start"),
        F.col("net_sales").alias("net_prev"),
    )
    out = weekly.join(prior, ["location_name", "week_start"], "left").withColumn(
        "net_prev", F.coalesce(F.col("net_prev"), _zero())
    )
    prev = F.col("net_prev").cast("double")
    return out.select(
        "location_name", "week_start", "net_sales", "net_prev",
        F.when(prev != 0, (F.col("net_sales") - F.col("net_prev")).cast("double") / prev * 100).alias("pct_change"),
    )


def daypart_sales(sales: DataFrame) -> DataFrame:
    """Net sales and tickets by store and daypart over the whole history."""
    return (
        sales.where(F.col("location_name").isNotNull())
        .groupBy("location_name", "daypart")
        .agg(net_of().alias("net_sales"), F.count("sale_id").alias("tickets"))
    )


def staff_exception_rates(sales: DataFrame) -> DataFrame:
    """Void, refund and discount rates per hashed cashier key and store."""
    agg = (
        sales.where(F.col("staff_key") != "unknown")
        .groupBy("location_name", "staff_key")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(F.col("voided")).alias("voids"),
            F.count_if(F.col("refunded")).alias("refunds"),
            F.count_if(F.col("discount_rate") > 0).alias("discounted"),
        )
    )
    return agg.select(
        "location_name", "staff_key", "tickets", "voids", "refunds", "discounted",
        ratio(F.col("voids"), F.col("tickets")).alias("void_rate"),
        ratio(F.col("refunds"), F.col("tickets")).alias("refund_rate"),
        ratio(F.col("discounted"), F.col("tickets")).alias("discount_share"),
    )


def store_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Tickets per store, weekday and hour, with the weekday's trading days."""
    base = sales.where(F.col("location_name").isNotNull())
    cells = base.groupBy("location_name", "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("voided")).alias("voids"),
        F.count_if(F.col("discount_rate") > 0).alias("discounts"),
    )
    days = (
        base.select("location_name", "day_of_week", "date").distinct()
        .groupBy("location_name", "day_of_week")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return cells.join(days, ["location_name", "day_of_week"], "inner").select(
        "location_name", "day_of_week", "hour", "tickets", "voids", "discounts", "days",
        ratio(F.col("tickets"), F.col("days")).alias("avg_tickets"),
    )


def category_daily_sales(items: DataFrame) -> DataFrame:
    """Line sales, discount, units and line count per store, local date and category."""
    return (
        items.where(F.col("voided") == F.lit(False))
        .groupBy("location_name", "date", "category")
        .agg(
            F.coalesce(F.sum("total"), _zero()).alias("net_sales"),
            F.coalesce(F.sum("discount"), _zero()).alias("discount"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def basket_size_distribution(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Tickets and net sales by number of lines per ticket, per store."""
    counts = lines.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(F.count(F.lit(1)).alias("lines"))
    tickets = sales.where(~F.col("voided") & F.col("location_name").isNotNull()).select(
        "sale_id", "location_name", "total"
    )
    return (
        tickets.join(counts, "sale_id", "left")
        .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("long"))
        .groupBy("location_name", "lines")
        .agg(F.count(F.lit(1)).alias("tickets"), F.coalesce(F.sum("total"), _zero()).alias("net_sales"))
    )


def promo_aov_by_store(sales: DataFrame) -> DataFrame:
    """Average order value with and without promotion per store, whole history."""
    promo = F.col("discount_rate") > 0
    no_promo = F.col("discount_rate") == 0
    agg = (
        sales.where(F.col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(
            F.count_if(promo).alias("promo_tickets"),
            F.sum(F.when(promo & ~F.col("voided"), F.col("total"))).alias("_promo_net"),
            F.count_if(no_promo).alias("no_promo_tickets"),
            F.sum(F.when(no_promo & ~F.col("voided"), F.col("total"))).alias("_no_promo_net"),
        )
    )
    return agg.select(
        "location_name",
        "promo_tickets",
        ratio(F.col("_promo_net"), F.col("promo_tickets")).alias("aov_promo"),
        "no_promo_tickets",
        ratio(F.col("_no_promo_net"), F.col("no_promo_tickets")).alias("aov_no_promo"),
    )
