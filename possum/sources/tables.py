"""Readers for landed export tables kept as Parquet.

A landing folder holds one Parquet dataset per export kind, values still as
the text the point-of-sale system wrote. Column pruning and filters on these
readers reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TICKETS = "pos_tickets"
LINES = "pos_lines"
DOCUMENTS = "export_files"
STORES = "store_directory"
REVIEWS = "exception_reviews"
MANAGERS = "store_managers"
AUDIT_TICKETS = "audit_tickets"
AUDIT_VERDICTS = "audit_verdicts"


def table_path(directory: str, name: str) -> str:
    return os.path.join(directory, f"{name}.parquet")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(directory, name))


def spread(df: DataFrame, most: int = 32) -> DataFrame:
    """Deal rows to more tasks where a small input would keep only a few cores busy.

    Cleaning and parsing are CPU work, and one task has to read a whole Parquet
    row group. Large inputs have row groups enough and pass without a shuffle.
    """
    tasks = min(most, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def raw_tickets(spark: SparkSession, directory: str) -> DataFrame:
    """Ticket rows as landed: every export column is text."""
    return read_table(spark, directory, TICKETS)


def raw_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Line-item rows as landed: every export column is text."""
    return read_table(spark, directory, LINES)


def export_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Whole export documents awaiting load, one per row."""
    return spread(read_table(spark, directory, DOCUMENTS))


def store_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Store master data: code, canonical name, IANA zone, opening dates."""
    return read_table(spark, directory, STORES)


def exception_reviews(spark: SparkSession, directory: str) -> DataFrame:
    """Manager verdicts on store-days."""
    return read_table(spark, directory, REVIEWS)


def store_managers(spark: SparkSession, directory: str) -> DataFrame:
    """Which manager may see which store, with revoked grants."""
    return read_table(spark, directory, MANAGERS)
