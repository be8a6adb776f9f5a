"""Reports for store managers: restatements, incident lists and the incident models."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from possum.operators import cleaning, managers, restatements
from tests import rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_corrections_restate_both_store_days(spark):
    # Made-up exports: a ticket is corrected the next day, then moved to another store and voided.
    base = dict(sale_id="1", ts="2025-09-01T15:00:00Z", location_name="Columbus", subtotal="10", total="10", voided="false", refunded="false")
    day = lambda n, hour=12: dt.datetime(2025, 9, n, hour)
    landed = [
        base | dict(source_file="a", file_time=day(2)),
        base | dict(source_file="b", file_time=day(2, 13), total="12"),
        base | dict(source_file="c", file_time=day(3), total="15"),
        base | dict(source_file="d", file_time=day(5), location_name="Cincinnati", total="15"),
        base | dict(source_file="e", file_time=day(6), location_name="Cincinnati", total="15"),
        base | dict(source_file="f", file_time=day(7), location_name="Cincinnati", total="15", voided="true"),
    ]
    found = restatements.sales_restatements(cleaning.clean_tickets(rows.tickets(spark, landed)), rows.directory(spark))
    got = sorted((r.location_name, r.landed_on.day, r.tickets, float(r.net_sales), float(r.net_change)) for r in found.collect())
    assert got == [
        ("Cincinnati", 5, 1, 15.0, 15.0), ("Cincinnati", 7, 1, 0.0, -15.0),
        ("Columbus", 2, 1, 12.0, 12.0), ("Columbus", 3, 1, 15.0, 3.0), ("Columbus", 5, 0, 0.0, -15.0),
    ]


def test_incident_list_joins_flags_and_latest_verdicts(spark):
    # Made-up scores and reviews.
    day = dt.date(2025, 9, 1)
    scores = spark.createDataFrame([("A", day, 0.9, True), ("B", day, 0.1, False), ("C", day, 0.2, False)], "location_name string, date date, score double, flagged boolean")
    counts = spark.createDataFrame([(n, day, 40, 5, 1) for n in "ABC"], "location_name string, date date, tickets long, voids long, refunds long")
    at = lambda hour: dt.datetime(2025, 9, 2, hour)
    reviews = spark.createDataFrame(
        [(1, " b ", day, at(1), "normal", None), (2, "B", day, at(2), "incident", "till"), (3, "c", day, at(1), "incident", None),
         (4, "C", day, at(1), "normal", None), (5, "closed", day, at(1), "incident", None), (6, " ", day, at(1), "incident", None)],
        "review_id long, location_name string, business_date date, reviewed_at timestamp, verdict string, note string",
    )
    got = {r.location_name: (r.score, r.flagged, r.tickets, r.verdict, r.note) for r in managers.store_day_incidents(scores, counts, reviews).collect()}
    assert got == {"A": (0.9, True, 40, None, None), "B": (0.1, False, 40, "incident", "till"), "Closed": (None, False, 0, "incident", None)}
