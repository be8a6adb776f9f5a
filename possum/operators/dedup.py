"""Keep one current row per key: the newest export wins.

Precedence is (file_time, source_file, row digest): a later file is the
truth, and when one file holds differing rows for a key the digest of the
cleaned values picks one deterministically, in batch and streaming alike.

The winner is found with ``max(struct(precedence..., payload...))`` grouped
by key, an aggregate that sorts its rows. Few keys with many rows each are
combined before the shuffle (:func:`latest_per_key`). Where nearly every row
has a key of its own, that first step would sort whole input splits for
nothing and spill them, so such rows are dealt out by key first
(:func:`latest_of_many_keys`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """64-bit digest of cleaned values; the last tie-break within one file."""
    return F.xxhash64(*[F.col(c) for c in columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``precedence`` tuple."""
    payload = [c for c in df.columns if c not in keys and c not in precedence]
    best = F.max(F.struct(*[F.col(c) for c in list(precedence) + payload])).alias("_best")
    return (
        df.groupBy(*keys)
        .agg(best)
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(precedence) + payload])
    )


def latest_of_many_keys(df: DataFrame, keys: Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """As :func:`latest_per_key`, for tables with few rows per key: each row is shuffled once and sorted once."""
    return latest_per_key(df.repartition(*keys), keys, precedence)
