"""Reports that store managers and their supervisors follow up on.

Shifts, promotions, daily briefs and incidents are built from the ticket fact
and the enriched views. Rows are grouped by store-day, minute or promotion
before any window or join, so no step holds all tickets of a store at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.text import squeeze_blank
from possum.operators import star
from possum.operators.kpis import MONEY_SUM
from possum.operators.reports import net_of
from possum.operators.reviews import INCIDENT, latest_reviews

SHIFT_GAP_MINUTES = 240
SPIKE_FACTORS = tuple(1 + k / 2 for k in range(19))
MANAGER_VIEW_NAME = "v_manager_tickets"


def cashier_shifts(sales: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Shifts of each cashier in each store: runs of tickets without a gap of more than ``gap_minutes``.

    Tickets without a cashier are left out. A shift may cross midnight. Tickets
    of one minute are summed first, so the ordered window holds minutes.
    """
    cashier = ["location_name", "staff_key"]
    minutes = sales.where(F.col("staff_key") != "unknown").groupBy(*cashier, "calendar_key").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("voided").alias("voids"),
        F.count_if("refunded").alias("refunds"),
        F.count_if(F.col("discount_rate") > 0).alias("discounted"),
        net_of().alias("net_sales"),
    )
    in_order = Window.partitionBy(*cashier).orderBy("calendar_key")
    opens = F.coalesce(F.col("calendar_key") - F.lag("calendar_key").over(in_order) > gap_minutes, F.lit(True))
    shifts = (
        minutes.withColumn("_opens", opens.cast("long")).withColumn("_shift", F.sum("_opens").over(in_order))
        .groupBy(*cashier, "_shift")
        .agg(
            F.min("calendar_key").alias("start_key"), F.max("calendar_key").alias("end_key"),
            *[F.sum(c).alias(c) for c in ("tickets", "voids", "refunds", "discounted")],
            F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"),
        )
    )
    length = F.nullif(F.col("end_key") - F.col("start_key"), F.lit(0))
    return shifts.drop("_shift").withColumn("tickets_per_hour", F.try_divide(F.col("tickets") * 60.0, length))


def hourly_staff_coverage(sales: DataFrame, directory: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Cashiers on shift and their tickets for each store and UTC hour that a shift covers.

    A shift covers every hour from its first to its last ticket, quiet ones
    too. Every ticket of a known cashier belongs to a shift, so tickets are
    counted from the sales themselves and added to the covered hours. Date and
    hour are the store's wall time when the UTC hour begins.
    """
    whole_hour = lambda key: F.floor(F.col(key) / 60)
    who = ["location_name", "staff_key"]
    nothing = F.lit(0).cast("long")
    covered = cashier_shifts(sales, gap_minutes).select(
        *who, F.explode(F.sequence(whole_hour("start_key"), whole_hour("end_key"))).alias("hour_key"), nothing.alias("tickets"), nothing.alias("voids")
    )
    sold = sales.where(F.col("staff_key") != "unknown").groupBy(*who, whole_hour("calendar_key").alias("hour_key")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if("voided").alias("voids")
    )
    hours = (
        covered.unionByName(sold).groupBy(*who, "hour_key").agg(F.sum("tickets").alias("tickets"), F.sum("voids").alias("voids"))
        .groupBy("location_name", "hour_key")
        .agg(F.count(F.lit(1)).alias("cashiers"), F.sum("tickets").alias("tickets"), F.sum("voids").alias("voids"))
    )
    return star.with_store_time(hours.withColumn("ts", F.timestamp_seconds(F.col("hour_key") * 3600)), directory).select(
        "location_name", "hour_key", "date", "hour", "cashiers", "tickets", "voids",
        (F.col("tickets") / F.col("cashiers")).alias("tickets_per_cashier"),
    )


def promo_effectiveness(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Each promotion's tickets against undiscounted tickets of the same stores.

    A ticket counts for every promotion on its lines. The baseline gives each
    ticket the means of its own store; stores without baseline tickets are left
    out of it.
    """
    by_promo = lines.groupBy("sale_id", "promo_name").agg(F.sum("quantity").alias("items"), F.sum("discount").alias("discount"))
    promo = F.when(F.col("promo_name").isNotNull(), F.struct("promo_name", "discount"))
    baskets = by_promo.groupBy("sale_id").agg(F.sum("items").alias("items"), F.collect_list(promo).alias("promos"))
    tickets = (
        sales.where(~F.col("voided")).select("sale_id", "location_name", "total", "discount_rate")
        .join(baskets, "sale_id", "left").withColumn("items", F.coalesce("items", F.lit(0)))
    )
    plain = tickets.where((F.col("discount_rate") == 0) & (F.coalesce(F.size("promos"), F.lit(0)) <= 0))
    stores = plain.groupBy(F.col("location_name").alias("_store")).agg(
        F.avg("items").alias("_items"), F.avg(F.col("total").cast("double")).alias("_total")
    )
    sold = (
        tickets.select("location_name", "total", "items", F.explode("promos").alias("promo"))
        .groupBy("promo.promo_name", "location_name")
        .agg(
            F.count(F.lit(1)).alias("tickets"), F.sum("promo.discount").alias("discount"),
            F.sum("items").alias("items"), F.sum("total").alias("total"),
        )
    )
    matched = sold.join(stores, F.col("location_name").eqNullSafe(F.col("_store")), "left")
    compared = F.sum(F.when(F.col("_items").isNotNull(), F.col("tickets")))
    count = F.sum("tickets")
    return matched.groupBy("promo_name").agg(
        count.alias("tickets"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast(MONEY_SUM).alias("discount_total"),
        (F.sum("items") / count).cast("double").alias("items_per_ticket"),
        (F.sum(F.col("_items") * F.col("tickets")) / compared).alias("base_items_per_ticket"),
        (F.sum("total").cast("double") / count).alias("aov"),
        (F.sum(F.col("_total") * F.col("tickets")) / compared).alias("base_aov"),
    )


def manager_tickets(tickets: DataFrame, grants: DataFrame) -> DataFrame:
    """Tickets each manager may see: those of stores with a grant that still stands.

    ``tickets`` is the view without raw cashier ids. Logins and store names
    match whatever their case and padding; blank ones match nothing.
    """
    name = lambda column: F.lower(squeeze_blank(F.col(column)))
    standing = (
        grants.where(F.col("revoked_on").isNull())
        .select(name("manager_login").alias("manager_login"), name("location_name").alias("_store"))
        .dropna().distinct()
    )
    seen = tickets.withColumn("_store", name("location_name")).join(standing, "_store")
    return seen.select("manager_login", *tickets.columns)


def _top_name(lines: DataFrame, name: str, measure: str) -> DataFrame:
    """Per store-day, the name with the greatest sum; the first in order among equals."""
    sums = lines.where(F.col(name).isNotNull()).groupBy("location_name", "date", name).agg(F.sum(measure).alias("_sum"))
    best = F.min(F.struct(-F.col("_sum"), F.col(name).alias("name")))
    return sums.groupBy("location_name", "date").agg(best.getField("name").alias("_name"))


def store_daily_brief(store_days: DataFrame, spikes: DataFrame, issues: DataFrame, items: DataFrame) -> DataFrame:
    """One row per store-day: sales against the same weekday before, spikes, issues, best product and promotion."""
    day = ["location_name", "date"]
    week_before = Window.partitionBy("location_name").orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    previous = F.coalesce(F.sum("net_sales").over(week_before), F.lit(0)).cast(MONEY_SUM)
    days = store_days.where(F.col("location_name").isNotNull()).select(*day, "net_sales", "tickets", "aov", previous.alias("net_prev"))
    sold = items.where(~F.col("voided"))
    change = (F.col("net_sales") - F.col("net_prev")).cast("double") / F.col("net_prev").cast("double") * 100
    return (
        days.join(spikes.select(*day, "void_spike", "refund_spike"), day, "left")
        .join(issues.groupBy(*day).agg(F.count(F.lit(1)).alias("issues")), day, "left")
        .join(_top_name(sold, "product_name", "total").withColumnRenamed("_name", "top_product"), day, "left")
        .join(_top_name(sold, "promo_name", "discount").withColumnRenamed("_name", "top_promotion"), day, "left")
        .select(
            *day, "net_sales", "tickets", "aov", "net_prev", F.when(F.col("net_prev") != 0, change).alias("pct_change"),
            "void_spike", "refund_spike", F.coalesce("issues", F.lit(0)).cast("long").alias("issues"), "top_product", "top_promotion",
        )
    )


def store_day_incidents(scores: DataFrame, store_days: DataFrame, reviews: DataFrame) -> DataFrame:
    """Store-days that the incident model flags or that a manager's latest review calls an incident."""
    day = ["location_name", "date"]
    counts = store_days.select(*day, "tickets", "voids", "refunds")
    flagged = F.coalesce("flagged", F.lit(False))
    listed = scores.join(latest_reviews(reviews), day, "full").where(flagged | (F.col("verdict") == INCIDENT))
    return listed.join(counts, day, "left").select(
        *day, "score", flagged.alias("flagged"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tickets", "voids", "refunds")],
        "verdict", "reviewed_at", "note",
    )


def spike_threshold_tuning(spikes: DataFrame, reviews: DataFrame, factors: Sequence[float] = SPIKE_FACTORS) -> DataFrame:
    """Hits, false alarms and misses of each pair of spike factors on reviewed store-days.

    A factor flags every day that a larger one flags, so each day is reduced to
    how many void and refund factors flag it; pairs are then counted on that
    small table.
    """
    factors = sorted(set(map(float, factors)))
    choices = F.array(*map(F.lit, factors))
    flagging = lambda kind: F.size(F.filter(choices, lambda f: F.col(f"{kind}_rate") > f * F.col(f"{kind}_median")))
    counted = (
        spikes.join(latest_reviews(reviews), ["location_name", "date"])
        .groupBy(flagging("void").alias("v"), flagging("refund").alias("r"), F.coalesce(F.col("verdict") == INCIDENT, F.lit(False)).alias("incident"))
        .agg(F.count(F.lit(1)).alias("days"))
    )
    none = spikes.sparkSession.range(1).select(F.lit(0).alias("v"), F.lit(0).alias("r"), F.lit(False).alias("incident"), F.lit(0).cast("long").alias("days"))
    pairs = (
        counted.unionByName(none).select("*", F.posexplode(choices).alias("i", "void_factor"))
        .select("*", F.posexplode(choices).alias("j", "refund_factor"))
    )
    flagged, incident = (F.col("i") < F.col("v")) | (F.col("j") < F.col("r")), F.col("incident")
    days = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("days"))), F.lit(0))
    result = pairs.groupBy("void_factor", "refund_factor").agg(
        days(flagged & incident).alias("hits"), days(flagged & ~incident).alias("false_alarms"), days(~flagged & incident).alias("misses")
    )
    hits, wrong = F.col("hits"), F.col("false_alarms") + F.col("misses")
    balance = F.coalesce(F.try_divide(2.0 * hits, 2 * hits + wrong), F.lit(0.0))
    order = Window.orderBy(balance.desc(), "void_factor", "refund_factor")
    return result.select(
        "*", F.try_divide(hits, hits + F.col("false_alarms")).alias("precision"),
        F.try_divide(hits, hits + F.col("misses")).alias("recall"), (F.row_number().over(order) == 1).alias("best"),
    )
