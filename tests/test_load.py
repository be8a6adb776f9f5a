"""Loading rules: dedup precedence, rejects, calendar keys, idempotence, upserts."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from possum.operators import cleaning, star
from possum.plans.warehouse import Warehouse
from tests import rows


def _load(spark, sales, lines=(), directory=None):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="possum-load-"))
    wh.load(rows.tickets(spark, list(sales)), rows.lines(spark, list(lines)), directory or rows.directory(spark))
    return wh


def test_later_file_wins_even_when_date_moves(spark):
    first = dict(sale_id="9", ts="2025-09-01T15:00:00Z", location_name="Columbus", total="10",
                 source_file="a.csv", file_time=dt.datetime(2025, 9, 2))
    corrected = dict(first, ts="2025-09-03T15:00:00Z", total="12", source_file="b.csv", file_time=dt.datetime(2025, 9, 5))
    wh = _load(spark, [corrected, first, first])
    got = wh.sales_fact().collect()
    assert len(got) == 1
    assert got[0]["total"] == Decimal("12") and got[0]["sale_date"] == dt.date(2025, 9, 3)


def test_same_time_greater_source_file_wins(spark):
    a = dict(sale_id="9", ts="2025-09-01T15:00:00Z", location_name="Columbus", total="10", source_file="a.csv")
    b = dict(a, total="11", source_file="b.csv")
    assert _load(spark, [a, b]).sales_fact().first()["total"] == Decimal("11")


def test_staff_dimension_holds_cashiers_of_current_tickets_only(spark):
    first = dict(sale_id="9", ts="2025-09-01T15:00:00Z", staff_id="e07", source_file="a.csv")
    corrected = dict(first, staff_id=" e08", source_file="b.csv")
    found = _load(spark, [first, corrected, dict(first, sale_id="10", staff_id="E08"), dict(first, sale_id="11", staff_id=None)]).dim_staff()
    assert [r.staff_id for r in found.collect()] == ["E08"]


def test_newest_spellings_give_the_products_of_all_lines(spark):
    line = dict(line_item_id="1", product_id="p1", product_name="flower a", category="Flower", source_file="a.csv")
    later = dt.datetime(2025, 9, 9)
    raw = rows.lines(spark, [
        line, dict(line, product_id="P1 ", source_file="c.csv", product_name="Flower B"), dict(line, source_file="b.csv"),
        dict(line, product_id=None, file_time=later), dict(line, product_id=None, category=None),
        dict(line, line_item_id=" ", product_name="No Line", file_time=later),
    ])
    newest = star.newest_spellings(raw)
    assert newest.where("line_item_id = ' '").isEmpty()
    every, few = (star.product_versions(cleaning.clean_lines(df)) for df in (raw, newest))
    assert sorted(map(str, every.collect())) == sorted(map(str, few.collect())) and every.count() == 2


def test_rejects_have_reasons_and_cover_every_row(spark):
    data = [
        dict(sale_id="1", ts="2025-09-01T15:00:00Z", subtotal="$5", source_file="f"),
        dict(sale_id="  ", ts="2025-09-01T15:00:00Z", source_file="f"),
        dict(sale_id=None, ts="junk", source_file="f"),
        dict(sale_id="2", ts="junk", source_file="f"),
        dict(sale_id="3", ts=None, source_file="f"),
    ]
    raw = rows.tickets(spark, data)
    clean = cleaning.clean_tickets(raw).collect()
    rejects = sorted((r["sale_id"] or "", r["reason"]) for r in cleaning.reject_tickets(raw).collect())
    assert [r["sale_id"] for r in clean] == ["1"] and clean[0]["subtotal"] == Decimal(0)
    assert rejects == [("", "missing_sale_id"), ("  ", "missing_sale_id"), ("2", "bad_ts"), ("3", "bad_ts")]
    assert len(clean) + len(rejects) == len(data)


def test_calendar_minutes_and_zones(spark):
    data = [
        dict(sale_id="1", ts="2025-09-01T10:15:05Z", location_name="Columbus", source_file="f"),
        dict(sale_id="2", ts="2025-09-01T10:15:40Z", location_name="Columbus", source_file="f"),
        dict(sale_id="3", ts="2025-09-01T10:15:40Z", location_name="Denver Store", source_file="f"),
    ]
    directory = rows.directory(spark, [
        ("CO01", "Columbus", "America/New_York", "OH", dt.date(2020, 1, 1), None),
        ("DE01", "Denver Store", "America/Denver", "CO", dt.date(2020, 1, 1), None),
    ])
    wh = _load(spark, data, directory=directory)
    cal = wh.dim_calendar().collect()
    assert len(cal) == 2 and {r["tz"] for r in cal} == {"America/New_York", "America/Denver"}
    assert wh.sales_fact().count() == 3
    secs = {r["sale_id"]: r["ts_local"].second for r in wh.sales_fact().collect()}
    assert secs == {"1": 5, "2": 40, "3": 40}


def test_ids_stay_text_and_unknown_store_uses_default_zone(spark):
    data = [dict(sale_id="10", ts="2025-09-01T15:00:00Z", location_name="  nowhere  ", staff_id="007",
                 source_file="f")]
    wh = _load(spark, data)
    assert wh.dim_staff().first()["staff_id"] == "007"
    assert wh.sales_fact().first()["tz"] == "America/New_York"
    assert wh.sales_fact().first()["location_name"] == "Nowhere"


def test_null_product_id_keys_by_name(spark):
    data = [dict(line_item_id="L1", sale_id="1", product_id=None, product_name="flower a", category="flower",
                 source_file="f")]
    line = cleaning.clean_lines(rows.lines(spark, data)).first()
    assert line["product_id"] == "Flower A"
    assert line["product_key"] == hashlib.sha1(b"Flower A").hexdigest()[:10]


def test_refund_sign_and_rate_rules(spark):
    data = [
        dict(sale_id="1", ts="2025-09-01T15:00:00Z", total="48", refunded="true", subtotal="0", discount_amount="5",
             source_file="f"),
        dict(sale_id="2", ts="2025-09-01T15:00:00Z", total="-48", refunded="1", subtotal="10", source_file="f"),
        dict(sale_id="3", ts="2025-09-01T15:00:00Z", subtotal="10", discount_amount="20", source_file="f"),
        dict(sale_id="4", ts="2025-09-01T15:00:00Z", subtotal="10", discount_amount="-1", source_file="f"),
    ]
    got = {r["sale_id"]: r for r in _load(spark, data).sales_fact().collect()}
    assert got["1"]["total"] == Decimal("-48") and got["2"]["total"] == Decimal("-48")
    assert [got[k]["discount_rate"] for k in "1234"] == [0.0, 0.0, 1.0, 0.0]


def test_reload_is_idempotent_and_partition_independent(spark):
    raw = rows.tickets(spark, rows.SAMPLE_SALES * 3)
    lines = rows.lines(spark, rows.SAMPLE_LINES * 2)
    a = Warehouse(spark, tempfile.mkdtemp(prefix="possum-a-")).load(raw, lines, rows.directory(spark))
    b = Warehouse(spark, tempfile.mkdtemp(prefix="possum-b-")).load(raw.repartition(5), lines.repartition(3),
                                                                     rows.directory(spark))
    a.load(raw, lines, rows.directory(spark))
    for left, right in [(a.sales_fact(), b.sales_fact()), (a.line_fact(), b.line_fact())]:
        assert left.count() == right.count()
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    assert a.sales_fact().groupBy("sale_id").count().where("count > 1").count() == 0


def test_views_preserve_row_counts(spark):
    orphan = dict(line_item_id="LX", sale_id="NOPE", product_id="P9", product_name="X", category="Y", source_file="f")
    no_sale = dict(line_item_id="LY", sale_id=None, product_id="P9", product_name="X", category="Y", source_file="f")
    wh = _load(spark, rows.SAMPLE_SALES, rows.SAMPLE_LINES + [orphan, no_sale])
    assert wh.sales_view().count() == wh.sales_fact().count()
    items = wh.items_view()
    assert items.count() == wh.line_fact().count() == 6
    assert items.where(F.col("location_name").isNull()).count() == 2
