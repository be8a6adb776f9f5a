"""Report filters: date window, value lists, category semi-join, last week.

A filter state is a frozen value object turned into Column predicates.
Lists are IN-lists of cleaned text; an empty list means "no filter" and the
default "every option" list means "any non-NULL value", which is what an
IN-list of all distinct values would keep, without computing that list.
Category and staff filters become semi joins, never collected id lists.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "all"
WINDOW_DAYS = 7
PRIOR_WEEK_DAYS = 7

FilterList = tuple[str, ...] | str


@dataclass(frozen=True)
class FilterState:
    """What a store manager picked. ``date_range`` None disables the date filter;
    "default" asks for the default window (last seven local dates with sales)."""

    date_range: tuple[dt.date, dt.date] | str | None = "default"
    locations: FilterList = ALL
    order_types: FilterList = ALL
    dayparts: FilterList = ALL
    staff: FilterList = field(default_factory=tuple)
    categories: FilterList = field(default_factory=tuple)


DEFAULT_FILTERS = FilterState()


def default_date_window(sales: DataFrame) -> DataFrame:
    """One row: the last seven local dates ending at the latest sale date.

    ``start_date`` is the later of the least date and ``end_date - 6``; without
    any dated ticket both ends are the current UTC date.
    """
    bounds = sales.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    end = F.coalesce(F.col("_hi"), F.current_date())
    start = F.coalesce(F.greatest(F.col("_lo"), F.date_sub(F.col("_hi"), WINDOW_DAYS - 1)), F.current_date())
    return bounds.select(start.alias("start_date"), end.alias("end_date"))


def resolve_range(sales: DataFrame, state: FilterState) -> tuple[dt.date, dt.date] | None:
    """Concrete (start, end) of the state's date range.

    The default window is two scalars from one aggregate; they become literal
    bounds so the date filter prunes ``sale_date`` partitions at the scan.
    """
    if state.date_range is None:
        return None
    if state.date_range == "default":
        row = default_date_window(sales).first()
        return row["start_date"], row["end_date"]
    start, end = state.date_range
    return (start, end) if start <= end else (end, start)


def _in_list(col: Column, values: FilterList) -> Column | None:
    if values == ALL:
        return col.isNotNull()
    if not values:
        return None
    return col.isin(list(values))


def attribute_predicate(state: FilterState) -> Column | None:
    """AND of the store, order type, daypart and cashier lists; NULL never matches."""
    parts = [
        _in_list(F.col("location_name"), state.locations),
        _in_list(F.col("order_type"), state.order_types),
        _in_list(F.col("daypart"), state.dayparts),
        _in_list(F.col("staff_id"), state.staff),
    ]
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    pred = parts[0]
    for p in parts[1:]:
        pred = pred & p
    return pred


def filter_sales(sales: DataFrame, items: DataFrame, state: FilterState = DEFAULT_FILTERS,
                 date_range: tuple[dt.date, dt.date] | None | str = "resolve") -> DataFrame:
    """Tickets passing the date range, the value lists and the category filter.

    With a non-empty category list (and any line at all) a ticket needs at
    least one line in a chosen category; its whole-ticket amounts are kept.
    """
    rng = resolve_range(sales, state) if date_range == "resolve" else date_range
    out = sales
    if rng is not None:
        out = out.where(F.col("date").between(F.lit(rng[0]), F.lit(rng[1])))
    pred = attribute_predicate(state)
    if pred is not None:
        out = out.where(pred)
    cats = category_predicate(state)
    if cats is not None and not items.isEmpty():
        chosen = items.where(cats).select("sale_id")
        out = out.join(chosen, "sale_id", "left_semi")
    return out


def category_predicate(state: FilterState) -> Column | None:
    if state.categories == ALL:
        return F.col("category").isNotNull()
    return _in_list(F.col("category"), state.categories)


def filtered_items(items: DataFrame, filtered_sales: DataFrame, state: FilterState = DEFAULT_FILTERS) -> DataFrame:
    """Lines of the filtered tickets, limited to the chosen categories."""
    out = items.join(filtered_sales.select("sale_id"), "sale_id", "left_semi")
    cats = category_predicate(state)
    return out.where(cats) if cats is not None else out


def window_items(items: DataFrame, filtered_sales: DataFrame, state: FilterState = DEFAULT_FILTERS,
                 date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """:func:`filtered_items` from the items view alone, as far as it can tell.

    Lines carry their ticket's date, store, order type and daypart, so these
    filters skip whole dates and need no join. Only a cashier list does: lines
    don't name the cashier.
    """
    if state.staff:
        return filtered_items(items, filtered_sales, state)
    out = items.where(F.col("voided").isNotNull())
    if date_range is not None:
        out = out.where(F.col("date").between(F.lit(date_range[0]), F.lit(date_range[1])))
    for part in (attribute_predicate(state), category_predicate(state)):
        out = out if part is None else out.where(part)
    return out


def non_void_items(filtered_lines: DataFrame, exclude_voided: bool = True) -> DataFrame:
    """Filtered lines of tickets that were not voided.

    Lines carry their ticket's ``voided`` flag from the items view, so this is
    a filter on the already semi-joined lines rather than another join.
    """
    return filtered_lines.where(~F.col("voided")) if exclude_voided else filtered_lines


def prior_week_sales(sales: DataFrame, filtered: DataFrame,
                     date_range: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Tickets one week before the window, in stores, order types and dayparts seen now.

    Each of the three value sets is checked on its own with NULL-safe
    equality; staff and category filters do not apply.
    """
    if date_range is None:
        return sales.limit(0)
    start = F.date_sub(F.lit(date_range[0]), PRIOR_WEEK_DAYS)
    end = F.date_sub(F.lit(date_range[1]), PRIOR_WEEK_DAYS)
    out = sales.where(F.col("date").between(start, end))
    for name in ("location_name", "order_type", "daypart"):
        seen = filtered.select(F.col(name).alias("_seen")).distinct()
        out = out.join(seen, out[name].eqNullSafe(seen["_seen"]), "left_semi")
    return out


def two_weeks(sales: DataFrame, state: FilterState, date_range: tuple[dt.date, dt.date]) -> tuple[DataFrame, Column, Column]:
    """Tickets of the window and of the one a week earlier in one table, with a condition for each.

    For states without a category list. The earlier tickets are filtered by date alone.
    """
    start, end = date_range
    week = dt.timedelta(days=PRIOR_WEEK_DAYS)
    now, chosen = F.col("date").between(F.lit(start), F.lit(end)), attribute_predicate(state)
    both = sales.where(F.col("date").between(F.lit(start - week), F.lit(end)))
    return both, now if chosen is None else now & chosen, F.col("date").between(F.lit(start - week), F.lit(end - week))
