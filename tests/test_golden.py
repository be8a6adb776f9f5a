"""The sample exports end to end: load, views, KPI card and reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from possum.operators import filters, kpis, reports
from possum.plans.warehouse import Warehouse
from tests import rows


@pytest.fixture(scope="module")
def sample(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="possum-golden-"))
    wh.load(rows.tickets(spark, rows.SAMPLE_SALES), rows.lines(spark, rows.SAMPLE_LINES), rows.directory(spark))
    return wh


def _window(wh, state=filters.DEFAULT_FILTERS):
    sales, items = wh.sales_view(), wh.items_view()
    rng = filters.resolve_range(sales, state)
    s = filters.filter_sales(sales, items, state, date_range=rng)
    lines = filters.filtered_items(items, s, state)
    prior = filters.prior_week_sales(sales, s, rng)
    return sales, items, rng, s, lines, prior


def test_fact_rows(sample):
    got = {r["sale_id"]: r for r in sample.sales_fact().collect()}
    assert set(got) == {"S001", "S002", "S003"}
    s1, s2, s3 = got["S001"], got["S002"], got["S003"]
    assert s1["ts_local"] == dt.datetime(2025, 9, 1, 6, 15) and s1["calendar_key"] == 29278695
    assert s2["ts_local"] == dt.datetime(2025, 9, 1, 10, 30) and s2["calendar_key"] == 29278950
    assert s3["ts_local"] == dt.datetime(2025, 9, 2, 14, 45) and s3["calendar_key"] == 29280645
    assert (s1["location_id"], s2["location_id"]) == (507111213, 711065672)
    assert (s1["staff_key"], s2["staff_key"]) == ("c7d1b283cf", "8159e60b64")
    assert (s1["discount_rate"], s2["discount_rate"], s3["discount_rate"]) == (0.1, 0.0, 0.1)
    assert s3["total"] == Decimal("-48")


def test_dimension_counts_and_view(sample):
    assert sample.dim_location().count() == 2
    assert sample.dim_staff().count() == 2
    assert sample.dim_product().count() == 3
    assert sample.dim_calendar().count() == 3
    view = {r["sale_id"]: r for r in sample.sales_view().collect()}
    assert view["S001"]["day_of_week"] == "Monday" and view["S001"]["daypart"] == "open-noon"
    assert view["S003"]["day_of_week"] == "Tuesday" and view["S003"]["daypart"] == "noon-5"
    items = {r["line_item_id"] for r in sample.items_view().collect()}
    assert items == {"Li001", "Li002", "Li003", "Li004"}


def test_default_window(sample):
    row = filters.default_date_window(sample.sales_view()).first()
    assert (row["start_date"], row["end_date"]) == (dt.date(2025, 9, 1), dt.date(2025, 9, 2))


def test_kpis_default_filters(sample):
    _, _, _, s, lines, prior = _window(sample)
    k = kpis.kpi_summary(s, lines, prior).first()
    assert k["net_sales"] == Decimal("135") and k["net_prev"] == Decimal("0") and k["pct_change"] is None
    assert k["tickets"] == 3 and k["aov"] == pytest.approx(45.0)
    assert k["items_per_ticket"] == pytest.approx(5 / 3)
    assert k["discount_rate"] == pytest.approx(15 / 230)
    assert k["aov_promo"] == pytest.approx(24.5) and k["aov_no_promo"] == pytest.approx(86.0)
    assert k["void_rate"] == 0.0 and k["refund_rate"] == pytest.approx(1 / 3)


def test_kpis_category_filter(sample):
    state = filters.FilterState(categories=("Flower",))
    _, _, _, s, lines, prior = _window(sample, state)
    k = kpis.kpi_summary(s, lines, prior).first()
    assert k["net_sales"] == Decimal("183") and k["tickets"] == 2
    assert k["aov"] == pytest.approx(91.5) and k["items_per_ticket"] == pytest.approx(1.5)
    assert k["discount_rate"] == pytest.approx(10 / 180)
    assert k["aov_promo"] == pytest.approx(97.0) and k["aov_no_promo"] == pytest.approx(86.0)
    assert k["refund_rate"] == 0.0


def test_reports(sample):
    _, _, _, s, lines, _ = _window(sample)
    assert [tuple(r) for r in reports.tender_mix(s).collect()] == [("Delivery", 1), ("Pickup", 2)]
    daily = [tuple(r)[:4] for r in reports.daily_exceptions(s).collect()]
    assert daily == [(dt.date(2025, 9, 1), 2, 0, 0), (dt.date(2025, 9, 2), 1, 0, 1)]
    spikes = reports.exception_spikes(reports.daily_exceptions(s)).collect()
    assert not any(r["void_spike"] or r["refund_spike"] for r in spikes)
    movers = [tuple(r) for r in reports.top_movers(reports.product_movers(filters.non_void_items(lines))).collect()]
    assert movers == [("Flower A", "Flower", Decimal("90"), 3), ("Concentrate C", "Concentrate", Decimal("50"), 1),
                      ("Edible B", "Edible", Decimal("40"), 1)]
    hourly = [tuple(r) for r in reports.hourly_activity(s).collect()]
    assert hourly == [(6, 1, 0, 1), (10, 1, 0, 0), (14, 1, 0, 1)]
    assert reports.hourly_activity_long(reports.hourly_activity(s)).count() == 9


def test_promo_comparison_two_rows(sample):
    _, _, _, s, lines, prior = _window(sample)
    got = {r["promo"]: r["aov"] for r in kpis.promo_comparison(kpis.kpi_summary(s, lines, prior)).collect()}
    assert got == {"With Promo": pytest.approx(24.5), "Without Promo": pytest.approx(86.0)}


def test_void_changes_net_not_tickets(spark):
    voided = [dict(r) for r in rows.SAMPLE_SALES]
    voided[0]["voided"] = "true"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="possum-void-"))
    wh.load(rows.tickets(spark, voided), rows.lines(spark, rows.SAMPLE_LINES), rows.directory(spark))
    _, _, _, s, lines, prior = _window(wh)
    k = kpis.kpi_summary(s, lines, prior).first()
    assert k["net_sales"] == Decimal("38") and k["tickets"] == 3 and k["aov"] == pytest.approx(38 / 3)
    movers = {r["product_name"]: r["net_sales"] for r in reports.product_movers(filters.non_void_items(lines)).collect()}
    assert movers["Flower A"] == Decimal("30")
    everything = {r["product_name"]: r["net_sales"] for r in
                  reports.product_movers(filters.non_void_items(lines, exclude_voided=False)).collect()}
    assert everything["Flower A"] == Decimal("90")
    # A refunded ticket's lines still count positive in movers.
    assert everything["Concentrate C"] == Decimal("50")


def test_no_sales_gives_no_kpi_row(spark, sample):
    empty = sample.sales_view().limit(0)
    assert kpis.kpi_summary(empty, sample.items_view().limit(0), empty).count() == 0


def test_no_lines_falls_back_to_ticket_items(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="possum-nolines-"))
    wh.load(rows.tickets(spark, rows.SAMPLE_SALES), rows.lines(spark, []), rows.directory(spark))
    _, _, _, s, lines, prior = _window(wh)
    assert kpis.kpi_summary(s, lines, prior).first()["items_per_ticket"] == pytest.approx(6 / 3)


def test_prior_week_sets_checked_separately(spark):
    def sale(i, day, store, otype):
        return dict(sale_id=f"W{i}", ts=f"2025-09-{day:02d}T15:00:00Z", location_name=store, order_type=otype,
                    subtotal="10", total="10", source_file="f.csv")

    data = [sale(1, 15, "A", "Pickup"), sale(2, 15, "B", "Delivery"), sale(3, 8, "A", "Delivery"),
            sale(4, 8, "C", "Pickup")]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="possum-prior-"))
    wh.load(rows.tickets(spark, data), rows.lines(spark, []), rows.directory(spark))
    state = filters.FilterState(date_range=(dt.date(2025, 9, 15), dt.date(2025, 9, 15)))
    _, _, rng, s, _, prior = _window(wh, state)
    assert [r["sale_id"] for r in prior.collect()] == ["W3"]


def test_spike_with_zero_median(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 9, d), 100, v, 0, v / 100, 0.0) for d, v in [(1, 0), (2, 0), (3, 1)]],
        "date date, tickets bigint, voids bigint, refunds bigint, void_rate double, refund_rate double",
    )
    flags = [r["void_spike"] for r in reports.exception_spikes(daily).orderBy("date").collect()]
    assert flags == [False, False, True]


def test_null_order_type_kept_unfiltered_only(spark):
    data = [dict(r) for r in rows.SAMPLE_SALES]
    data[1]["order_type"] = None
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="possum-nullot-"))
    wh.load(rows.tickets(spark, data), rows.lines(spark, rows.SAMPLE_LINES), rows.directory(spark))
    _, _, _, s, _, _ = _window(wh)
    assert s.count() == 2
    unfiltered = filters.FilterState(order_types=(), dayparts=(), locations=())
    _, _, _, s_all, _, _ = _window(wh, unfiltered)
    assert s_all.count() == 3
    assert [r["order_type"] for r in reports.tender_mix(s_all).collect()] == ["Pickup"]
    assert s_all.where(F.col("order_type").isNull()).count() == 1
