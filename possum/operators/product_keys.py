"""One lasting key for products that some exports name by SKU and others by name alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions import clean_text
from possum.operators import cleaning
from possum.schemas import LINE_RAW_COLUMNS

BY_NAME = "by_name"


def product_mentions(raw_lines: DataFrame) -> DataFrame:
    """Product of every cleaned line, and whether its key comes from the name for want of a SKU."""
    lines = cleaning.with_missing_columns(raw_lines, LINE_RAW_COLUMNS)
    marked = lines.withColumn(BY_NAME, clean_text(F.col("product_id").cast("string")).isNull())
    return cleaning.clean_lines(marked, keep=(BY_NAME,)).select(BY_NAME, "product_id", "product_name", "product_key")


def product_key_repair(mentions: DataFrame) -> DataFrame:
    """Map the key of each product known by name to that of its SKU.

    A name leads to a SKU only if lines with a SKU use it for exactly one; else
    the product keeps its own key. Lines are counted per name and SKU first, so
    the name that most lines carry is a few rows when names are compared.
    """
    counted = mentions.groupBy("product_name", BY_NAME, "product_id", "product_key").agg(F.count(F.lit(1)).alias("lines"))
    named, sku = F.col(BY_NAME), ~F.col(BY_NAME) & F.col("product_name").isNotNull()
    products = counted.groupBy("product_name").agg(
        F.max(F.when(named, F.col("product_key"))).alias("product_key"), F.sum(F.when(named, F.col("lines"))).alias("lines"),
        F.count_if(sku).alias("skus"), F.min(F.when(sku, F.col("product_key"))).alias("_sku_key"),
    )
    master = F.when(F.col("skus") == 1, F.col("_sku_key")).otherwise(F.col("product_key"))
    return products.where(F.col("lines").isNotNull()).select("product_key", "product_name", "lines", "skus", master.alias("master_key"))


def with_master_keys(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """``lines`` with each ``product_key`` replaced by its lasting one."""
    moved = mapping.where(F.col("product_key") != F.col("master_key")).select("product_key", "master_key")
    joined = lines.join(moved, "product_key", "left").withColumn("product_key", F.coalesce("master_key", "product_key"))
    return joined.select(*lines.columns)
