"""Managers' verdicts on store-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.text import clean_text

INCIDENT = "incident"


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest review of each store and date, then the one with the greatest id.

    Store names are cleaned like those of tickets; blank ones are ignored.
    """
    latest = F.max(F.struct("reviewed_at", "review_id", "verdict", "note")).alias("_last")
    return (
        reviews.groupBy(clean_text(F.col("location_name")).alias("location_name"), F.col("business_date").alias("date"))
        .agg(latest).where(F.col("location_name").isNotNull())
        .select("location_name", "date", "_last.verdict", "_last.reviewed_at", "_last.note")
    )
