"""The dashboard KPI card as one aggregation.

Filtered tickets (S), their filtered lines (L) and last week's comparison
tickets (P) are stacked with a source tag and reduced by a single
aggregate with per-source conditions. That is one partial + final
aggregation and no joins between one-row results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,4)"
_SRC = "_src"


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; 0 when the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))), F.lit(0.0))


def _stack(sales: DataFrame, lines: DataFrame, prior: DataFrame) -> DataFrame:
    s = sales.select(
        F.lit("S").alias(_SRC), "sale_id", "total", "subtotal", "discount_amount",
        "number_of_items", "voided", "refunded", "discount_rate",
        F.lit(None).cast("int").alias("quantity"),
    )
    line_rows = lines.select(F.lit("L").alias(_SRC), F.col("quantity"))
    p = prior.select(F.lit("P").alias(_SRC), "total", "voided")
    return s.unionByName(line_rows, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)


def kpi_summary(sales: DataFrame, lines: DataFrame, prior: DataFrame) -> DataFrame:
    """KPI card over filtered tickets; no row when there are none.

    Voided tickets leave net sales but stay in the ticket count, the item
    fallback, the discount rate and both exception rates.
    """
    src = F.col(_SRC)
    measures = {**_measures(src == "S", src == "P"), "_line_items": F.sum(F.when(src == "L", F.col("quantity")))}
    return _card(_stack(sales, lines, prior).agg(*[m.alias(n) for n, m in measures.items()]))


def window_kpis(sales: DataFrame, lines: DataFrame, now: Column, before: Column) -> DataFrame:
    """:func:`kpi_summary` from one scan of the tickets.

    ``now`` and ``before`` tell the window's tickets and last week's. Both are
    summed per store, order type and daypart; last week counts where each of
    the three also occurs now, which the small table of sums can tell.
    """
    now, before = F.coalesce(now, F.lit(False)), F.coalesce(before, F.lit(False))
    parts = ("location_name", "order_type", "daypart")
    measures = _measures(F.col("_now"), F.col("_before"))
    sums = sales.withColumns({"_now": now, "_before": before}).where("_now or _before").groupBy(*parts).agg(*[m.alias(n) for n, m in measures.items()])
    seen = [F.max("tickets").over(Window.partitionBy(part)) > 0 for part in parts]
    sums = sums.withColumn("net_prev", F.when(seen[0] & seen[1] & seen[2], F.col("net_prev"))).select(*measures)
    both = sums.unionByName(lines.agg(F.sum("quantity").alias("_line_items")), allowMissingColumns=True)
    return _card(both.agg(*[F.sum(c).alias(c) for c in both.columns]))


def _measures(now: Column, before: Column) -> dict[str, Column]:
    """Sums over tickets that the card is made of."""
    live = now & ~F.col("voided")
    promo, no_promo = now & (F.col("discount_rate") > 0), now & (F.col("discount_rate") == 0)
    total = lambda condition: F.sum(F.when(condition, F.col("total")))
    return {
        "net_sales": total(live),
        "tickets": F.count(F.when(now, F.col("sale_id"))),
        "_ticket_items": F.sum(F.when(live, F.col("number_of_items"))),
        "_discount": F.sum(F.when(now, F.col("discount_amount"))),
        "_subtotal": F.sum(F.when(now, F.col("subtotal"))),
        "_promo_net": total(promo & ~F.col("voided")),
        "_promo_tickets": F.count(F.when(promo, F.col("sale_id"))),
        "_no_promo_net": total(no_promo & ~F.col("voided")),
        "_no_promo_tickets": F.count(F.when(no_promo, F.col("sale_id"))),
        "net_prev": total(before & ~F.col("voided")),
        "_voids": F.count_if(now & F.col("voided")),
        "_refunds": F.count_if(now & F.col("refunded")),
    }


def _card(sums: DataFrame) -> DataFrame:
    """The card from the sums over all tickets and lines; no row without tickets."""
    known = {c: F.coalesce(F.col(c).cast(MONEY_SUM), _zero_money()) for c in ("net_sales", "net_prev")}
    known |= {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("_line_items", "_ticket_items")}
    agg = sums.withColumns(known)
    items = F.when(F.col("_line_items") == 0, F.col("_ticket_items")).otherwise(F.col("_line_items"))
    prev = F.col("net_prev").cast("double")
    return agg.where(F.col("tickets") > 0).select(
        "net_sales",
        "net_prev",
        F.when(prev != 0, (F.col("net_sales") - F.col("net_prev")).cast("double") / prev * 100).alias("pct_change"),
        "tickets",
        ratio(F.col("net_sales"), F.col("tickets")).alias("aov"),
        ratio(items, F.col("tickets")).alias("items_per_ticket"),
        ratio(F.col("_discount"), F.col("_subtotal")).alias("discount_rate"),
        ratio(F.col("_promo_net"), F.col("_promo_tickets")).alias("aov_promo"),
        ratio(F.col("_no_promo_net"), F.col("_no_promo_tickets")).alias("aov_no_promo"),
        ratio(F.col("_voids"), F.col("tickets")).alias("void_rate"),
        ratio(F.col("_refunds"), F.col("tickets")).alias("refund_rate"),
    )


def promo_comparison(kpis: DataFrame) -> DataFrame:
    """Two rows, 'With Promo' and 'Without Promo', with the card's AOV of each."""
    return kpis.select(
        F.col("aov_promo").alias("With Promo"), F.col("aov_no_promo").alias("Without Promo")
    ).unpivot([], ["With Promo", "Without Promo"], "promo", "aov")
