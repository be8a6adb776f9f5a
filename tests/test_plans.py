"""Physical plans: no Python in reports, date filters prune, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from possum.operators import cleaning, quality, star
from tests import rows


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("current", [
    lambda spark: star.current_tickets(cleaning.clean_tickets(rows.tickets(spark, rows.SAMPLE_SALES))),
    lambda spark: star.current_lines(cleaning.clean_lines(rows.lines(spark, rows.SAMPLE_LINES))),
])
def test_exports_are_not_sorted_before_they_are_dealt_out_by_key(spark, current):
    before_shuffle = _plan(current(spark)).rsplit("Exchange hashpartitioning", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_only_repeated_sales_are_compared_for_conflicts(spark):
    plan = _plan(quality.conflicting_reexports(cleaning.clean_tickets(rows.tickets(spark, rows.SAMPLE_SALES))))
    assert "LeftSemi" in plan.split("Expand", 1)[1]
