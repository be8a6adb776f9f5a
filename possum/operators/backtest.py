"""Backtest of incident detection: each month is scored with what was known when it began."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.operators import learning
from possum.operators.reviews import INCIDENT, latest_reviews

LEAST_INCIDENTS = 20


def _month_after(month: dt.date) -> dt.date:
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def incident_backtest(store_days: DataFrame, reviews: DataFrame, least_incidents: int = LEAST_INCIDENTS) -> DataFrame:
    """Score the store-days of each month by a model trained anew on verdicts given before it began.

    ``store_days`` holds tickets, voids and refunds per store and date. Months
    that know fewer than ``least_incidents`` incidents are left out. A day is
    compared with its store's days up to the end of its month, so nothing that
    happened later, and no verdict given later, can change its score.
    ``verdict`` is the latest one of all, to judge the scores by.
    """
    days = store_days.where(F.col("location_name").isNotNull() & F.col("date").isNotNull())
    months = sorted(r.month for r in days.select(F.trunc("date", "month").alias("month")).distinct().collect())
    final = latest_reviews(reviews).select("location_name", "date", "verdict")
    scored = []
    for month in months:
        begins = F.to_timestamp(F.lit(f"{month} 00:00:00"))
        known = latest_reviews(reviews.where(F.col("reviewed_at") < begins)).select(
            "location_name", "date", F.coalesce((F.col("verdict") == INCIDENT).cast("double"), F.lit(0.0)).alias("label")
        )
        count, incidents = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        if incidents < least_incidents:
            continue
        features = learning.store_day_features(days.where(F.col("date") < F.lit(_month_after(month))))
        model, threshold = learning.fit_known_days(features.join(known, ["location_name", "date"]))
        own = features.where(F.col("date") >= F.lit(month))
        scored.append(learning.scored_by(model, own).select(
            "location_name", "date", F.lit(count).cast("long").alias("known"), "score", (F.col("score") >= threshold).alias("flagged")
        ))
    if not scored:
        columns = "location_name string, date date, known long, verdict string, score double, flagged boolean"
        return days.sparkSession.createDataFrame([], columns)
    together = reduce(DataFrame.unionByName, scored)
    return together.join(final, ["location_name", "date"], "left").select("location_name", "date", "known", "verdict", "score", "flagged")
