"""Double-rung sales, refunds, tax returns, product keys and the incident backtest on small and landed rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from possum.operators import backtest, cleaning, product_keys, repayments, star, tax_returns
from tests import rows


def loaded(spark, tickets):
    return star.sales_fact(star.sales_rows(star.current_tickets(cleaning.clean_tickets(rows.tickets(spark, tickets))), rows.directory(spark)))


def test_doubles_across_slices_and_thrice_rung_sales(spark):
    # Made-up sales around a slice's end (midnight UTC): the same basket three times, then far later, then another basket.
    base = dict(location_name="Columbus", total="20", staff_id="a1")
    sold = [("1", "2025-09-01T23:55:00Z"), ("2", "2025-09-01T23:58:00Z"), ("3", "2025-09-02T00:08:00Z"), ("4", "2025-09-02T00:19:00Z"), ("5", "2025-09-02T00:20:00Z")]
    tickets = [base | dict(sale_id=i, ts=ts) for i, ts in sold]
    tickets += [base | dict(sale_id="6", ts="2025-09-01T23:56:00Z", voided="true"), base | dict(sale_id="7", ts="2025-09-01T23:56:00Z", location_name=None)]
    tickets += [base | dict(sale_id="8", ts="2025-09-01T23:57:00Z")]  # no lines
    line = lambda sale, n, product, quantity: dict(line_item_id=f"{sale}-{n}", sale_id=sale, product_id=product, quantity=quantity)
    lines = [line(s, 0, "p", "2") for s in "13467"] + [line("2", 0, "p", "1"), line("2", 1, "p", "1"), line("5", 0, "p", "3")]
    fact = star.line_fact(star.current_lines(cleaning.clean_lines(rows.lines(spark, lines))))
    found = repayments.double_rung_tickets(loaded(spark, tickets), fact)
    assert sorted((r.sale_id, r.previous_sale_id, r.minutes_apart, r.same_cashier) for r in found.collect()) == [("2", "1", 3, True), ("3", "2", 10, True)]
    wide = repayments.double_rung_tickets(loaded(spark, tickets), fact, minutes=3000)
    assert sorted((r.sale_id, r.previous_sale_id) for r in wide.collect()) == [("2", "1"), ("3", "2"), ("4", "3")]


def test_partial_refunds_add_up(spark):
    # Made-up refunds: two of one sale, one of a voided sale, one of itself, one of nothing.
    ticket = lambda i, total, **more: dict(sale_id=i, ts="2025-09-01T15:00:00Z", location_name="Columbus", total=total) | more
    refund = lambda i, total, of, **more: ticket(i, total, refunded="true", original_sale_id=of, **more)
    found = repayments.refund_reconciliation(loaded(spark, [
        ticket("1", "50", staff_id="a"), refund("2", "30", "1", staff_id="A"), refund("3", "-30", "1", staff_id="b"), refund("4", "9", "1", voided="true"),
        ticket("5", "10", voided="true"), refund("6", "10", "5"), refund("7", "10", "7"), refund("8", "10", "none"), refund("9", "10", None),
    ]))
    got = sorted((r.sale_id, float(r.paid), r.refunds, float(r.returned), float(r.excess), r.own_refunds) for r in found.collect())
    assert got == [("1", 50.0, 2, 60.0, 10.0, 1), ("5", 0.0, 1, 10.0, 10.0, 0)]


def test_late_exports_change_what_is_due(spark):
    # Made-up exports: a sale corrected after the filing day, one that lands late, one moved to the next month before filing.
    base = dict(ts="2025-09-10T15:00:00Z", location_name="Columbus", subtotal="100", tax_amount="7")
    at = lambda month, day: dt.datetime(2025, month, day, 23, 59)
    tickets = [
        base | dict(sale_id="1", source_file="a", file_time=at(9, 11)), base | dict(sale_id="1", source_file="b", file_time=at(10, 21), tax_amount="8"),
        base | dict(sale_id="2", source_file="c", file_time=at(10, 20)), base | dict(sale_id="3", source_file="d", file_time=at(11, 1), refunded="true"),
        base | dict(sale_id="4", source_file="e", file_time=at(9, 12)), base | dict(sale_id="4", source_file="f", file_time=at(10, 2), ts="2025-10-01T15:00:00Z"),
        base | dict(sale_id="5", source_file="g", file_time=None, location_name="Nowhere"),
    ]
    found = tax_returns.monthly_tax_returns(cleaning.clean_tickets(rows.tickets(spark, tickets)), rows.directory(spark))
    got = {(r.state, r.month.month): tuple(map(float, (r.sales_filed, r.tax_filed, r.sales_now, r.tax_now, r.tax_due))) for r in found.collect()}
    assert got == {("OH", 9): (200, 14, 100, 8, -6), ("OH", 10): (100, 7, 100, 7, 0), (None, 9): (0, 0, 100, 7, 7)}


def test_lines_take_the_lasting_key(spark):
    # Made-up lines: one name with one SKU, one with two, one without any.
    names = [("s1", "Kush"), (None, " KUSH "), ("s2", "Haze"), ("s3", "haze"), (" ", "Haze"), (None, "Gum"), (None, None), ("s4", None)]
    raw = rows.lines(spark, [dict(line_item_id=str(i), product_id=p, product_name=n) for i, (p, n) in enumerate(names)])
    mapping = product_keys.product_key_repair(product_keys.product_mentions(raw))
    assert {(r.product_name, r.lines, r.skus, r.master_key == r.product_key) for r in mapping.collect()} == {
        ("Kush", 1, 1, False), ("Haze", 1, 2, True), ("Gum", 1, 0, True), (None, 1, 0, True)
    }
    keys = {r.line_item_id: r.product_key for r in product_keys.with_master_keys(cleaning.clean_lines(raw), mapping).collect()}
    assert len(keys) == 8 and keys["0"] == keys["1"] and len(set(keys.values())) == 7
