"""Market-basket analysis: product pairs, frequent itemsets and rules.

A basket is the set of product keys on one non-voided ticket. Pair counts
use the Apriori bound: a pair cannot be on more tickets than either of its
products, so products below the threshold are dropped before the basket
self-join, and each basket contributes pairs only among its distinct
surviving products. Itemsets of any size use Spark's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PAIR_TICKETS = 5
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.1


def basket_items(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_key) of lines on non-voided tickets."""
    live = sales.where(~F.col("voided")).select("sale_id")
    return (
        lines.where(F.col("sale_id").isNotNull())
        .select("sale_id", "product_key")
        .join(live, "sale_id", "left_semi")
        .distinct()
    )


def _with_basket_count(df: DataFrame, items: DataFrame) -> DataFrame:
    n = items.agg(F.count_distinct("sale_id").alias("_baskets"))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(n.withColumn("_one", F.lit(1))), "_one").drop("_one")


def product_pairs(sales: DataFrame, lines: DataFrame, min_tickets: int = MIN_PAIR_TICKETS) -> DataFrame:
    """Unordered product pairs on at least ``min_tickets`` baskets, with lift."""
    items = basket_items(sales, lines)
    singles = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("_tickets"))
    frequent = singles.where(F.col("_tickets") >= min_tickets).select("product_key")
    kept = items.join(frequent, "product_key", "left_semi")
    a = kept.select("sale_id", F.col("product_key").alias("product_a"))
    b = kept.select("sale_id", F.col("product_key").alias("product_b"))
    pairs = (
        a.join(b, "sale_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .where(F.col("tickets") >= min_tickets)
    )
    ta = singles.select(F.col("product_key").alias("product_a"), F.col("_tickets").alias("tickets_a"))
    tb = singles.select(F.col("product_key").alias("product_b"), F.col("_tickets").alias("tickets_b"))
    out = _with_basket_count(pairs.join(ta, "product_a").join(tb, "product_b"), items)
    lift = F.col("tickets") * F.col("_baskets").cast("double") / (F.col("tickets_a") * F.col("tickets_b")).cast("double")
    return out.select("product_a", "product_b", "tickets", "tickets_a", "tickets_b", lift.alias("lift"))


def baskets(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per non-empty basket with its product keys."""
    return basket_items(sales, lines).groupBy("sale_id").agg(F.collect_list("product_key").alias("items"))


def fit_itemsets(sales: DataFrame, lines: DataFrame, min_support: float = MIN_SUPPORT,
                 min_confidence: float = MIN_CONFIDENCE):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets(sales, lines)
    )


def frequent_itemsets(sales: DataFrame, lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the baskets."""
    model = fit_itemsets(sales, lines, min_support)
    items = basket_items(sales, lines)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("count"))
    out = _with_basket_count(sets, items)
    return out.select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.col("_baskets")).alias("support"),
    )


def association_rules(sales: DataFrame, lines: DataFrame, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X -> y from the frequent itemsets with confidence, support and lift."""
    model = fit_itemsets(sales, lines, min_support, min_confidence)
    return model.associationRules.where(F.col("confidence") >= min_confidence).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
