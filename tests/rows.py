"""Small hand-built export rows for unit tests (all values as text, as landed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKET_FIELDS = [
    "sale_id", "ts", "location_name", "order_type", "subtotal", "discount_amount", "tax_amount", "total",
    "number_of_items", "staff_id", "voided", "refunded", "customer_type", "original_sale_id",
    "excise_tax", "local_tax", "state_tax", "source_file",
]
LINE_FIELDS = [
    "line_item_id", "sale_id", "product_id", "product_name", "category", "quantity", "unit_price",
    "total", "discount", "promo_name", "unit_cost", "source_file",
]
T0 = dt.datetime(2025, 9, 3, 12, 0, 0)


def tickets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in TICKET_FIELDS] + [T.StructField("file_time", T.TimestampType())]
    )
    data = [tuple(r.get(f) for f in TICKET_FIELDS) + (r.get("file_time", T0),) for r in rows]
    return spark.createDataFrame(data, schema)


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in LINE_FIELDS] + [T.StructField("file_time", T.TimestampType())]
    )
    data = [tuple(r.get(f) for f in LINE_FIELDS) + (r.get("file_time", T0),) for r in rows]
    return spark.createDataFrame(data, schema)


def directory(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    schema = "store_code string, location_name string, tz string, state string, opened_on date, closed_on date"
    if rows is None:
        rows = [
            ("CO01", "Columbus", "America/New_York", "OH", dt.date(2020, 1, 1), None),
            ("CI02", "Cincinnati", "America/New_York", "OH", dt.date(2020, 1, 1), None),
        ]
    return spark.createDataFrame(rows, schema)


# A small sample of two exports, made up for the tests: three tickets, four lines.
SAMPLE_SALES = [
    dict(sale_id="S001", ts="2025-09-01T10:15:00Z", location_name="Columbus", order_type="Pickup", subtotal="100",
         discount_amount="10", tax_amount="7", total="97", number_of_items="3", staff_id="A001", voided="false",
         refunded="false", source_file="sales.csv"),
    dict(sale_id="S002", ts="2025-09-01T14:30:00Z", location_name="Cincinnati", order_type="Delivery", subtotal="80",
         discount_amount="0", tax_amount="6", total="86", number_of_items="2", staff_id="A002", voided="false",
         refunded="false", source_file="sales.csv"),
    dict(sale_id="S003", ts="2025-09-02T18:45:00Z", location_name="Columbus", order_type="Pickup", subtotal="50",
         discount_amount="5", tax_amount="3", total="48", number_of_items="1", staff_id="A001", voided="false",
         refunded="true", source_file="sales.csv"),
]
SAMPLE_LINES = [
    dict(line_item_id="LI001", sale_id="S001", product_id="P001", product_name="Flower A", category="Flower",
         quantity="2", unit_price="30", total="60", discount="0", source_file="line_items.csv"),
    dict(line_item_id="LI002", sale_id="S001", product_id="P002", product_name="Edible B", category="Edible",
         quantity="1", unit_price="40", total="40", discount="10", source_file="line_items.csv"),
    dict(line_item_id="LI003", sale_id="S002", product_id="P001", product_name="Flower A", category="Flower",
         quantity="1", unit_price="30", total="30", discount="0", source_file="line_items.csv"),
    dict(line_item_id="LI004", sale_id="S003", product_id="P003", product_name="Concentrate C", category="Concentrate",
         quantity="1", unit_price="50", total="50", discount="5", source_file="line_items.csv"),
]
