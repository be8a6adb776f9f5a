"""Small report tables that every merge keeps current.

A warehouse that keeps them has one row per store and hour and one per store
and day. A merge works out the dates it changed anew and leaves all others, so
the tables always equal the same reports over the whole facts, whatever the
order in which streams and uploads wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.operators import reports, star

if TYPE_CHECKING:
    from possum.plans.warehouse import Warehouse

STORE_HOUR = "live_store_hour"
STORE_DAY = "live_store_day"


def store_hours(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Tickets, voids and discounted tickets per store, local date and hour."""
    return tickets.groupBy("location_name", "date", "hour").agg(
        F.count("*").alias("tickets"), F.count_if("voided").alias("voids"), F.count_if(F.col("discount_rate") > 0).alias("discounts")
    )


LIVE_TABLES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {STORE_HOUR: store_hours, STORE_DAY: reports.store_day_kpis}


def _tickets(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"date": F.col("sale_date"), "hour": F.hour("ts_local")})


def start(warehouse: Warehouse) -> None:
    """Let a warehouse keep the live tables from now on, built from what it holds."""
    if not warehouse.lines_are_placed():
        warehouse.place_lines()
        warehouse.commit()
    missing = [name for name in LIVE_TABLES if warehouse.read(name) is None]
    for name in missing:
        warehouse.publish_table(name, LIVE_TABLES[name](_tickets(warehouse.sales_rows()), star.items_view(warehouse.line_rows())))
    if missing:
        warehouse.commit()


def refreshed(warehouse: Warehouse, dates: list[str]) -> dict[str, DataFrame]:
    """The live tables with the given dates worked out anew, from facts that the current job wrote."""
    from possum.plans.warehouse import LINE_FACT, NO_DATE, SALES_FACT

    dates = [date for date in dates if date != NO_DATE]
    changed = F.col("date").isin([dt.date.fromisoformat(date) for date in dates])
    found = {}
    for name, build in LIVE_TABLES.items():
        stored = warehouse.read_latest(name)
        if stored is not None and dates:
            tickets = _tickets(warehouse.rows_of_dates(SALES_FACT, dates))
            items = star.items_view(warehouse.rows_of_dates(LINE_FACT, dates))
            found[name] = stored.where(~changed).unionByName(build(tickets, items))
    return found
