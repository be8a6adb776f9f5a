"""The star schema on Parquet: full loads, keyed merges and enriched views.

Tables under one root folder:

* ``sales_fact``   one current row per sale, one folder per local ``sale_date``
* ``line_fact``    one current row per line item. After a plain load of lines it is one
  folder; once merges go by date, lines lie in the folder of their ticket's date and
  with the ticket's store, time and flags
* ``dim_location``, ``dim_calendar``, ``dim_staff``, ``dim_product``
* ``ticket_quarantine``  raw ticket rows that could not be loaded, with a reason
* live tables, see :mod:`possum.plans.live_tables`, if the warehouse keeps any

Facts keep the precedence of their row (file time, source file, digest), so
later merges can tell whether an incoming row is newer than the stored one.

Tickets can be loaded alone; lines follow when they are needed.

A load or merge first writes new folders and then one snapshot file that names
the folders of every table. A merge writes only the dates it changes and names
the old folders for all others. Readers follow a snapshot, so a job that dies
half way publishes nothing, and a reader never sees a mix. One writer at a
time: two at once would publish snapshots that miss each other's changes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from possum.functions import day_name, daypart
from possum.operators import cleaning, star
from possum.operators.dedup import latest_per_key
from possum.plans import live_tables, storage
from possum.schemas import (
    DIM_CALENDAR_COLUMNS,
    DIM_LOCATION_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_STAFF_COLUMNS,
    ITEMS_VIEW_NAME,
    LINE_FACT_COLUMNS,
    LINE_TICKET_COLUMNS,
    PRECEDENCE_COLUMNS,
    REJECT_COLUMNS,
    SALES_FACT_COLUMNS,
    SALES_VIEW_COLUMNS,
    SALES_VIEW_NAME,
    STAFF_FREE_VIEW_COLUMNS,
    STAFF_FREE_VIEW_NAME,
)

SALES_FACT = "sales_fact"
LINE_FACT = "line_fact"
DIM_LOCATION = "dim_location"
DIM_CALENDAR = "dim_calendar"
DIM_STAFF = "dim_staff"
DIM_PRODUCT = "dim_product"
QUARANTINE = "ticket_quarantine"
DOCUMENT_QUARANTINE = "document_quarantine"
PRODUCT_PRECEDENCE = ["_file_time", "_source_file"]
SNAPSHOTS = "_snapshots"
READERS = "_readers"
STREAMS = "_streams"
STAGING = "staging"
TICKET_TABLES = (SALES_FACT, DIM_LOCATION, DIM_CALENDAR, DIM_STAFF, QUARANTINE)
CORE_TABLES = (*TICKET_TABLES, LINE_FACT, DIM_PRODUCT)

BY_DATE = "sale_date"
STORED_TICKET = [*SALES_FACT_COLUMNS, *PRECEDENCE_COLUMNS]
BARE_LINE = [*LINE_FACT_COLUMNS, *PRECEDENCE_COLUMNS]
STORED_LINE = [*LINE_FACT_COLUMNS, *LINE_TICKET_COLUMNS, *PRECEDENCE_COLUMNS]
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a date


@dataclass
class Changes:
    """What a merge did to tickets."""

    before: DataFrame  # stored rows that were replaced
    after: DataFrame  # rows that replaced them or are new
    state: DataFrame  # all rows of the dates that were rewritten, as they are now


class Warehouse:
    """A star schema rooted at one folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        """``number`` opens the warehouse as one snapshot left it, for reading only."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.number = number
        self._pending: dict[str, object] = {}
        self._made: list[str] = []
        self._open: dict[str, DataFrame] = {}

    # -- snapshots ----------------------------------------------------------
    def snapshot(self, number: int | None = None) -> tuple[int, dict]:
        """(number, table -> its folders) of the latest committed snapshot, or of a given one."""
        number = self.number if number is None else number
        if number is None:
            found = storage.versions(self.spark, self.table_dir(SNAPSHOTS))
            if not found:
                return 0, {}
            number = found[-1]
        text = storage.read_text(self.spark, storage.version_path(self.table_dir(SNAPSHOTS), number) + "/tables.json")
        return number, json.loads(text or "{}")

    def last_batch(self, stream: str) -> int:
        """Last micro-batch of a stream that a snapshot holds; -1 before the first."""
        return self.snapshot()[1].get(STREAMS, {}).get(stream, -1)

    def commit(self, batch: tuple[str, int] | None = None) -> int:
        """Publish every table written since the last commit in one snapshot.

        ``batch`` names the stream and micro-batch that the tables come from,
        so that a replay of it can be told from new data.
        """
        current, tables = self.snapshot()
        tables = {**tables, **self._pending}
        if batch is not None:
            tables[STREAMS] = {**tables.get(STREAMS, {}), batch[0]: batch[1]}
        folder = storage.version_path(self.table_dir(SNAPSHOTS), current + 1)
        storage.write_text(self.spark, f"{folder}/tables.json", json.dumps(tables, sort_keys=True))
        storage.write_text(self.spark, f"{folder}/_SUCCESS", "")
        self._pending = {}
        return current + 1

    @contextmanager
    def reading(self) -> Iterator["Warehouse"]:
        """The latest snapshot, kept from removal until the block ends."""
        number = self.snapshot()[0]
        marker = f"{self.root}/{READERS}/{uuid.uuid4().hex}"
        storage.write_text(self.spark, marker, str(number))
        try:
            yield Warehouse(self.spark, self.root, number)
        finally:
            storage.remove(self.spark, marker)

    def remove_old_versions(self, keep: int = 2) -> int:
        """Remove folders that this object wrote and that no kept snapshot names; returns their number.

        Kept are the last ``keep`` snapshots and those held by :meth:`reading`.
        Folders that another run wrote are never touched.
        """
        numbers = storage.versions(self.spark, self.table_dir(SNAPSHOTS))
        held = {int(text) for text in storage.read_texts(self.spark, f"{self.root}/{READERS}")}
        named = set()
        for number in {*numbers[-keep:], *held}:
            for table in self.snapshot(number)[1].values():
                named.update(_folders(table))
        for table in self._pending.values():
            named.update(_folders(table))
        old = [folder for folder in self._made if folder not in named]
        for folder in old:
            storage.remove(self.spark, folder)
        self._made = [folder for folder in self._made if folder in named]
        return len(old)

    # -- table access -------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _entry(self, name: str, committed: bool = False):
        own = None if committed else self._pending.get(name)
        return own or self.snapshot()[1].get(name)

    def _frame(self, entry) -> DataFrame:
        """Rows of a snapshot's table; folders never change, so their file lists are kept."""
        key = json.dumps(entry, sort_keys=True)
        if key not in self._open:
            if isinstance(entry, str):
                self._open[key] = storage.read_version(self.spark, entry)
            else:
                schema = StructType.fromJson(json.loads(entry["schema"]))
                self._open[key] = storage.read_dates(self.spark, list(entry["folders"].values()), schema)
        return self._open[key]

    def read(self, name: str) -> DataFrame | None:
        """A table as last committed."""
        entry = self._entry(name, committed=True)
        return self._frame(entry) if entry else None

    def read_latest(self, name: str) -> DataFrame | None:
        """A table as written by the current job, before or after its commit."""
        entry = self._entry(name)
        return self._frame(entry) if entry else None

    def rows_of_dates(self, name: str, dates: list[str]) -> DataFrame:
        """Rows of a dated table in the folders of some dates."""
        entry = self._entry(name)
        return self._frame({**entry, "folders": {d: f for d, f in entry["folders"].items() if d in set(dates)}})

    def is_loaded(self, needed: tuple[str, ...] = CORE_TABLES) -> bool:
        tables = self.snapshot()[1]
        return all(t in tables for t in needed)

    def publish_table(self, name: str, df: DataFrame) -> None:
        """Write a whole table; it counts from the next commit."""
        self._pending[name] = storage.publish(df, self.table_dir(name))
        self._made.append(self._pending[name])

    def publish_tables(self, tables: dict[str, DataFrame]) -> None:
        """Write several small tables at once; each alone would leave most of a cluster idle."""
        with ThreadPoolExecutor(len(tables) or 1) as pool:
            tasks = [pool.submit(inheritable_thread_target(self.spark)(self.publish_table), *item) for item in tables.items()]
        for task in tasks:
            task.result()

    def publish_dates(self, name: str, df: DataFrame, replaced: list[str] | None = None) -> None:
        """Write a dated table, or only its ``replaced`` dates; they count from the next commit."""
        folders = storage.publish_dates(df, self.table_dir(name), BY_DATE)
        self._made += folders.values()
        if replaced is not None:
            kept = self._entry(name)["folders"]
            folders = {**{d: f for d, f in kept.items() if d not in set(replaced)}, **folders}
        self._pending[name] = {"schema": df.schema.json(), "folders": folders}

    def _stored(self, name: str, columns: list[str]) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return df.select(*columns)

    def sales_rows(self) -> DataFrame:
        """Ticket fact with its precedence columns."""
        return self._stored(SALES_FACT, STORED_TICKET)

    def sales_fact(self) -> DataFrame:
        return self._stored(SALES_FACT, SALES_FACT_COLUMNS)

    def line_rows(self) -> DataFrame:
        """Line fact with what it knows of tickets and its precedence columns."""
        if isinstance(self._entry(LINE_FACT, committed=True), str):
            return star.with_ticket_columns(self._stored(LINE_FACT, BARE_LINE), self.sales_fact()).select(*STORED_LINE)
        return self._stored(LINE_FACT, STORED_LINE)

    def line_fact(self) -> DataFrame:
        return self._stored(LINE_FACT, LINE_FACT_COLUMNS)

    def dim_location(self) -> DataFrame:
        return self._stored(DIM_LOCATION, DIM_LOCATION_COLUMNS)

    def dim_calendar(self) -> DataFrame:
        return self._stored(DIM_CALENDAR, DIM_CALENDAR_COLUMNS)

    def dim_staff(self) -> DataFrame:
        return self._stored(DIM_STAFF, DIM_STAFF_COLUMNS)

    def product_rows(self) -> DataFrame:
        return self._stored(DIM_PRODUCT, DIM_PRODUCT_COLUMNS + PRODUCT_PRECEDENCE)

    def dim_product(self) -> DataFrame:
        return self._stored(DIM_PRODUCT, DIM_PRODUCT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._stored(QUARANTINE, REJECT_COLUMNS)

    # -- loading ------------------------------------------------------------
    def load(self, raw_tickets: DataFrame, raw_lines: DataFrame, directory: DataFrame) -> "Warehouse":
        """Full load of both exports, published as one snapshot."""
        self._write_tickets(raw_tickets, directory)
        self._write_lines(raw_lines, self._publish_placed)
        self.commit()
        return self

    def load_tickets(self, raw_tickets: DataFrame, directory: DataFrame) -> "Warehouse":
        """Load only the ticket export; :meth:`load_lines` can follow at any time."""
        self._write_tickets(raw_tickets, directory)
        self.commit()
        return self

    def load_lines(self, raw_lines: DataFrame) -> "Warehouse":
        """Load the line export beside the tickets that are there.

        Lines are not sorted by the date of their ticket: that would shuffle all of them twice more,
        and a job that reads them needs few of their columns. See :meth:`place_lines`.
        """
        self._write_lines(raw_lines, lambda lines: self.publish_table(LINE_FACT, lines.select(*BARE_LINE)))
        self.commit()
        return self

    def _write_lines(self, raw_lines: DataFrame, publish: Callable[[DataFrame], None]) -> None:
        with self.staging() as staged:
            newest = star.newest_spellings(raw_lines, staged)
            publish(star.current_lines(cleaning.clean_lines(raw_lines)))
            self._publish_products(star.product_versions(cleaning.clean_lines(newest)))

    def lines_are_placed(self) -> bool:
        """Whether lines lie in the folder of their ticket's date."""
        return not isinstance(self._entry(LINE_FACT), str)

    def place_lines(self) -> None:
        """Put lines into the folder of their ticket's date, for many merges that each change few dates."""
        if not self.lines_are_placed():
            self._publish_placed(self.read_latest(LINE_FACT))

    def _write_tickets(self, raw_tickets: DataFrame, directory: DataFrame) -> None:
        self.publish_quarantine(cleaning.reject_tickets(raw_tickets))
        tickets = star.sales_rows(star.current_tickets(cleaning.clean_tickets(raw_tickets)), directory)
        self._ticket_tables(tickets, lambda stored: star.staff_of(stored, raw_tickets))

    def load_rows(self, tickets: DataFrame, lines: DataFrame, products: DataFrame) -> None:
        """Write both facts and all dimensions from derived rows, one per key, replacing what was there."""
        self._ticket_tables(tickets, lambda _: star.dim_staff(tickets))
        self._line_tables(lines, products)

    def _ticket_tables(self, tickets: DataFrame, staff: Callable[[DataFrame], DataFrame]) -> None:
        """Write the tickets, then the dimensions from what was written; ``staff`` makes that of cashiers."""
        self.publish_dates(SALES_FACT, tickets.select(*STORED_TICKET))
        stored = self.read_latest(SALES_FACT)
        self.publish_tables({DIM_LOCATION: star.dim_location(stored), DIM_CALENDAR: star.dim_calendar(stored), DIM_STAFF: staff(stored)})

    def _line_tables(self, lines: DataFrame, products: DataFrame) -> None:
        self._publish_placed(lines)
        self._publish_products(products)

    def _publish_placed(self, lines: DataFrame) -> None:
        self.publish_dates(LINE_FACT, star.with_ticket_columns(lines, self.read_latest(SALES_FACT)).select(*STORED_LINE))

    def _publish_products(self, products: DataFrame) -> None:
        self.publish_table(DIM_PRODUCT, products.select(*DIM_PRODUCT_COLUMNS, *PRODUCT_PRECEDENCE))

    def publish_quarantine(self, rejects: DataFrame) -> None:
        self.publish_table(QUARANTINE, rejects.select(*REJECT_COLUMNS))

    def branch_of(self, source: "Warehouse") -> "Warehouse":
        """Start from another warehouse's tables without copying them; merges write here."""
        self._pending = {name: entry for name, entry in source.snapshot()[1].items() if name != STREAMS}
        return self

    # -- keyed merges -------------------------------------------------------
    def merge(self, tickets: DataFrame, lines: DataFrame, products: DataFrame, newer_only: bool = True,
              watch: Callable[[Changes], None] | None = None) -> None:
        """Replace tickets and lines by key, rewriting only the dates that change.

        ``tickets`` are derived fact rows (``star.sales_rows``) and ``lines``
        current line rows, one per key. With ``newer_only`` a stored row stays
        when its precedence is greater, so rows may arrive in any order;
        otherwise the incoming row always wins. A ticket may move to another
        date or store; its lines go along, also those that arrived before it.
        Lines that are not placed by date are written anew, without a shuffle.
        ``watch`` is called with what changed before the merge ends.
        """
        with self.staging() as staged:
            tickets, lines = staged(tickets), staged(lines)
            new_tickets = staged(_winners(tickets, self.read_latest(SALES_FACT), "sale_id", newer_only))
            stored_lines = self.read_latest(LINE_FACT)
            if not self.lines_are_placed():
                stored_lines = stored_lines.withColumn(BY_DATE, F.lit(None).cast("date"))
            new_lines = staged(_winners(lines, stored_lines, "line_item_id", newer_only))
            ticket_dates = _dates(new_tickets.where("_known").select("_stored_date"), new_tickets.select(BY_DATE))
            before = self.rows_of_dates(SALES_FACT, ticket_dates)
            replaced = before.join(new_tickets.select("sale_id"), "sale_id", "left_semi").select(*STORED_TICKET)
            if ticket_dates:
                staying = before.join(new_tickets.select("sale_id"), "sale_id", "left_anti")
                self.publish_dates(SALES_FACT, staying.select(*STORED_TICKET).unionByName(new_tickets.select(*STORED_TICKET)), ticket_dates)
            line_dates = self._merge_lines(new_tickets, new_lines)
            small = live_tables.refreshed(self, sorted({*ticket_dates, *line_dates}))
            if ticket_dates:
                small |= self._dimensions_with(new_tickets)
            if not lines.isEmpty():
                known = self.read_latest(DIM_PRODUCT).unionByName(products.select(*DIM_PRODUCT_COLUMNS, *PRODUCT_PRECEDENCE))
                small[DIM_PRODUCT] = latest_per_key(known, ["product_key"], [*PRODUCT_PRECEDENCE, "product_name", "category"])
            self.publish_tables(small)
            if watch is not None:
                watch(Changes(replaced, new_tickets, self.rows_of_dates(SALES_FACT, ticket_dates)))

    @contextmanager
    def staging(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Gives a function that writes rows to files and reads them back; the files go when the block ends.

        Merges read their batch many times. Spark knows the size of files, so it
        broadcasts a small batch and leaves the stored facts where they are.
        """
        made = []

        def staged(df: DataFrame) -> DataFrame:
            made.append(f"{self.table_dir(STAGING)}/{uuid.uuid4().hex}")
            df.write.parquet(made[-1])
            return self.spark.read.schema(df.schema).parquet(made[-1])

        try:
            yield staged
        finally:
            for folder in made:
                storage.remove(self.spark, folder)

    def _merge_lines(self, new_tickets: DataFrame, new_lines: DataFrame) -> list[str]:
        """Rewrite the dates of new lines, of lines they replace and of lines whose ticket changed."""
        tickets, stored = self.read_latest(SALES_FACT), self.read_latest(LINE_FACT)
        if not self.lines_are_placed():
            if new_lines.isEmpty():
                return []
            staying = stored.join(new_lines.select("line_item_id"), "line_item_id", "left_anti")
            self.publish_table(LINE_FACT, staying.select(*BARE_LINE).unionByName(new_lines.select(*BARE_LINE)))
            return []
        place = lambda df: df.select("sale_id", F.col(BY_DATE).alias("_date"))
        moved = stored.select("sale_id", BY_DATE).join(place(new_tickets), "sale_id")
        homes = new_lines.select("sale_id").distinct().join(place(tickets), "sale_id", "left")
        dates = _dates(
            moved.select(BY_DATE), moved.select("_date"), homes.select("_date"), new_lines.where("_known").select("_stored_date"),
        )
        if dates:
            staying = self.rows_of_dates(LINE_FACT, dates).join(new_lines.select("line_item_id"), "line_item_id", "left_anti")
            rows = staying.select(*BARE_LINE).unionByName(new_lines.select(*BARE_LINE))
            self.publish_dates(LINE_FACT, star.with_ticket_columns(rows, self.rows_of_dates(SALES_FACT, dates)).select(*STORED_LINE), dates)
        return dates

    def _dimensions_with(self, tickets: DataFrame) -> dict[str, DataFrame]:
        """Dimensions with the rows that new tickets add."""
        return {
            DIM_LOCATION: renewed_locations(self.read_latest(DIM_LOCATION), tickets),
            DIM_CALENDAR: _with_new_rows(self.read_latest(DIM_CALENDAR), star.dim_calendar(tickets), ["calendar_key", "tz"]),
            DIM_STAFF: _with_new_rows(self.read_latest(DIM_STAFF), star.dim_staff(tickets), ["staff_id"]),
        }

    # -- views --------------------------------------------------------------
    def sales_view(self, register: bool = True) -> DataFrame:
        """Every ticket with calendar parts of its own local time and its cashier id."""
        view = staff_joined(with_local_parts(self.sales_fact()), self.dim_staff())
        view = view.select(*SALES_VIEW_COLUMNS)
        if register:
            view.createOrReplaceTempView(SALES_VIEW_NAME)
        return view

    def staff_free_view(self, register: bool = True) -> DataFrame:
        """The ticket view without any column holding the raw cashier id."""
        view = with_local_parts(self.sales_fact()).select(*STAFF_FREE_VIEW_COLUMNS)
        if register:
            view.createOrReplaceTempView(STAFF_FREE_VIEW_NAME)
        return view

    def items_view(self, register: bool = True) -> DataFrame:
        """Every line with its ticket's store, local time and flags."""
        view = star.items_view(self.line_rows())
        if register:
            view.createOrReplaceTempView(ITEMS_VIEW_NAME)
        return view


def _folders(table) -> list[str]:
    if isinstance(table, str):
        return [table]
    return list(table.get("folders", {}).values())


def _winners(incoming: DataFrame, stored: DataFrame, key: str, newer_only: bool) -> DataFrame:
    """Incoming rows that replace a stored one or have none, with ``_known`` and the stored row's date.

    Only the key, date and precedence of stored rows are read. Where incoming
    rows always win, those that carry the stored row's values change nothing.
    """
    rank = F.struct(*PRECEDENCE_COLUMNS)
    versions = stored.select(key, F.lit(True).alias("_known"), F.col(BY_DATE).alias("_stored_date"), rank.alias("_stored"))
    found = incoming.join(versions.join(incoming.select(key), key, "left_semi"), key, "left")
    wins = rank > F.col("_stored") if newer_only else F.col("_row_digest") != F.col("_stored._row_digest")
    return found.where(F.col("_known").isNull() | wins).drop("_stored").withColumn("_known", F.coalesce("_known", F.lit(False)))


def _with_new_rows(stored: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows and those fresh ones whose key is not stored; only stored keys that the fresh rows share are compared."""
    known = stored.select(*key).join(fresh.select(*key), key, "left_semi")
    return stored.unionByName(fresh.join(known, key, "left_anti"))


def _dates(*columns: DataFrame) -> list[str]:
    """Distinct dates of one-column tables, as their folders name them."""
    every = columns[0].toDF("date")
    for more in columns[1:]:
        every = every.union(more.toDF("date"))
    return sorted(NO_DATE if r.date is None else r.date.isoformat() for r in every.distinct().collect())


def renewed_locations(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Store dimension with the batch's row for every store it names, such as after a zone change."""
    fresh = star.dim_location(batch_rows)
    return stored.join(fresh.select("location_name"), "location_name", "left_anti").unionByName(fresh)


def with_local_parts(fact: DataFrame) -> DataFrame:
    """Calendar parts of each ticket's exact local time; ``date`` is the partition column."""
    return fact.withColumns(
        {
            "date": F.col("sale_date"),
            "hour": F.hour("ts_local"),
            "day_of_week": day_name(F.col("ts_local")),
        }
    ).withColumn("daypart", daypart(F.col("hour")))


def staff_joined(tickets: DataFrame, staff: DataFrame) -> DataFrame:
    """Attach the cleaned cashier id by hashed key; 'unknown' finds none."""
    return tickets.join(staff, "staff_key", "left")
