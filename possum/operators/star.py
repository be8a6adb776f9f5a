"""Star schema: store time, facts and dimensions built from cleaned exports.

Foreign keys are recomputed from values (hashes of cleaned names and ids),
so building a fact needs no join against its dimensions. The only join is
the zone lookup against the store directory, a dimension that Spark
broadcasts when its measured size is under the broadcast threshold and
sort-merges otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions import (
    DEFAULT_TZ,
    calendar_key,
    clean_text,
    day_name,
    daypart,
    local_wall_time,
    location_id,
    squeeze_blank,
    staff_key,
    store_key,
)
from possum.operators.cleaning import with_missing_columns
from possum.operators.dedup import latest_per_key, row_digest
from possum.schemas import (
    DIM_CALENDAR_COLUMNS,
    DIM_LOCATION_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_STAFF_COLUMNS,
    ITEMS_VIEW_COLUMNS,
    LINE_COLUMNS,
    LINE_FACT_COLUMNS,
    LINE_RAW_COLUMNS,
    LINE_TICKET_COLUMNS,
    PRECEDENCE_COLUMNS,
    SALES_FACT_COLUMNS,
    TICKET_COLUMNS,
    TICKET_RAW_COLUMNS,
)


def store_zones(directory: DataFrame) -> DataFrame:
    """(store key, zone) per directory name; a missing zone means the default."""
    return (
        directory.select(store_key(F.col("location_name")).alias("_store_key"), F.col("tz"))
        .groupBy("_store_key")
        .agg(F.max("tz").alias("_dir_tz"))
    )


def with_store_time(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add tz, ts_local, date, hour, day_of_week, daypart and calendar_key.

    The zone is the directory's for the store's trimmed, lower-cased name,
    else the default zone.
    """
    zones = store_zones(directory)
    joined = df.join(zones, F.lower(df["location_name"]) == zones["_store_key"], "left")
    return (
        joined.drop("_store_key")
        .withColumn("tz", F.coalesce(F.col("_dir_tz"), F.lit(DEFAULT_TZ)))
        .drop("_dir_tz")
        .withColumn("ts_local", local_wall_time(F.col("ts"), F.col("tz")))
        .withColumns(
            {
                "date": F.to_date("ts_local"),
                "hour": F.hour("ts_local"),
                "day_of_week": day_name(F.col("ts_local")),
                "calendar_key": calendar_key(F.col("ts")),
            }
        )
        .withColumn("daypart", daypart(F.col("hour")))
    )


def store_local_calendar(tickets: DataFrame, directory: DataFrame) -> DataFrame:
    """Local wall time and calendar parts of each distinct (store, instant)."""
    pairs = tickets.select("location_name", "ts").distinct()
    return with_store_time(pairs, directory).select(
        "location_name", "ts", "tz", "ts_local", "date", "hour", "day_of_week", "daypart",
        "calendar_key",
    )


def current_tickets(tickets: DataFrame, keys: Sequence[str] = ("sale_id",)) -> DataFrame:
    """Latest version of each sale among cleaned ticket rows (plus precedence)."""
    payload = [c for c in TICKET_COLUMNS if c not in ("source_file", "file_time")]
    # Dealt out before the digest is added, which no shuffle could compress.
    ranked = tickets.repartition(*keys).select(
        *payload,
        *[k for k in keys if k not in payload],
        F.col("file_time").alias("_file_time"),
        F.col("source_file").alias("_source_file"),
        row_digest(payload).alias("_row_digest"),
    )
    return latest_per_key(ranked, keys, PRECEDENCE_COLUMNS)


def sales_rows(current: DataFrame, directory: DataFrame) -> DataFrame:
    """Ticket fact rows (with precedence and staff_id) from current ticket versions."""
    timed = with_store_time(current, directory)
    subtotal = F.col("subtotal").cast("double")
    rate = F.when(
        subtotal == 0, F.lit(0.0)
    ).otherwise(F.least(F.greatest(F.col("discount_amount").cast("double") / subtotal, F.lit(0.0)), F.lit(1.0)))
    return timed.select(
        "sale_id",
        "calendar_key",
        "tz",
        "ts_local",
        F.col("date").alias("sale_date"),
        location_id(F.col("location_name")).alias("location_id"),
        "location_name",
        staff_key(F.col("staff_id")).alias("staff_key"),
        "order_type",
        "subtotal",
        "discount_amount",
        "tax_amount",
        F.when(F.col("refunded"), -F.abs(F.col("total"))).otherwise(F.col("total")).alias("total"),
        "number_of_items",
        "voided",
        "refunded",
        rate.alias("discount_rate"),
        "customer_type",
        "original_sale_id",
        "excise_tax",
        "local_tax",
        "state_tax",
        "staff_id",
        *PRECEDENCE_COLUMNS,
    )


def sales_fact(rows: DataFrame) -> DataFrame:
    """Project ticket fact rows to the published columns."""
    return rows.select(*SALES_FACT_COLUMNS)


def dim_location(rows: DataFrame) -> DataFrame:
    """One row per loaded store name with its stable id and zone."""
    return (
        rows.where(F.col("location_name").isNotNull())
        .select(*DIM_LOCATION_COLUMNS)
        .distinct()
    )


def dim_calendar(rows: DataFrame) -> DataFrame:
    """Observed sale minutes per zone: wall time truncated to the minute."""
    minutes = rows.select("calendar_key", "tz").distinct()
    instant = F.timestamp_seconds(F.col("calendar_key") * 60)
    local = F.date_trunc("minute", local_wall_time(instant, F.col("tz"))).cast("timestamp_ntz")
    return (
        minutes.withColumn("ts_local", local)
        .withColumns(
            {
                "date": F.to_date("ts_local"),
                "hour": F.hour("ts_local"),
                "day_of_week": day_name(F.col("ts_local")),
            }
        )
        .withColumn("daypart", daypart(F.col("hour")))
        .select(*DIM_CALENDAR_COLUMNS)
    )


def dim_staff(rows: DataFrame) -> DataFrame:
    """Cleaned cashier ids of loaded tickets with their hashed key."""
    return (
        rows.where(F.col("staff_id").isNotNull())
        .select("staff_id")
        .distinct()
        .withColumn("staff_key", staff_key(F.col("staff_id")))
        .select(*DIM_STAFF_COLUMNS)
    )


def staff_of(rows: DataFrame, raw_tickets: DataFrame) -> DataFrame:
    """Staff dimension of stored tickets, which hold only hashed keys; the ids come from the export they were loaded from."""
    spellings = with_missing_columns(raw_tickets, TICKET_RAW_COLUMNS).select(F.col("staff_id").cast("string").alias("staff_id")).distinct()
    named = dim_staff(spellings.select(clean_text(F.col("staff_id")).alias("staff_id")))
    return named.join(rows.select("staff_key").distinct(), "staff_key", "left_semi").select(*DIM_STAFF_COLUMNS)


def current_lines(lines: DataFrame) -> DataFrame:
    """Latest version of each line among cleaned line rows (plus precedence)."""
    payload = [c for c in LINE_COLUMNS if c not in ("source_file", "file_time")]
    ranked = lines.repartition("line_item_id").select(
        *payload,
        F.col("file_time").alias("_file_time"),
        F.col("source_file").alias("_source_file"),
        row_digest(payload).alias("_row_digest"),
    )
    return latest_per_key(ranked, ["line_item_id"], PRECEDENCE_COLUMNS)


def line_fact(rows: DataFrame) -> DataFrame:
    return rows.select(*LINE_FACT_COLUMNS)


def product_versions(lines: DataFrame) -> DataFrame:
    """Per product key, the newest (name, category) with its precedence."""
    ranked = lines.select(
        "product_key",
        "product_id",
        F.col("file_time").alias("_file_time"),
        F.col("source_file").alias("_source_file"),
        "product_name",
        "category",
    )
    return latest_per_key(
        ranked, ["product_key"], ["_file_time", "_source_file", "product_name", "category"]
    )


def newest_spellings(raw_lines: DataFrame, staged: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Of the raw lines that spell a product alike, those of the latest file time.

    They give the same :func:`product_versions` as all lines, and only they need cleaning.
    ``staged`` may keep the list of spellings in files, so that Spark knows its size and can broadcast it.
    """
    spelling = ["product_id", "product_name", "category"]
    lines = with_missing_columns(raw_lines, [*LINE_RAW_COLUMNS, "file_time"]).where(squeeze_blank(F.col("line_item_id").cast("string")).isNotNull())
    latest = lines.groupBy(*[F.col(c).alias(f"_{c}") for c in spelling]).agg(F.max("file_time").alias("_file_time"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*spelling, "file_time")]
    return lines.join(staged(latest), same, "left_semi")


def dim_product(lines: DataFrame) -> DataFrame:
    """One row per product key with its current name and category."""
    return product_versions(lines).select(*DIM_PRODUCT_COLUMNS)


def with_ticket_columns(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Lines with what they need to know of their ticket, NULL for those without one.

    Lines without a sale id can never match; they bypass the join so that
    NULL keys do not pile up in one shuffle partition.
    """
    known = tickets.select("sale_id", *LINE_TICKET_COLUMNS)
    keyed = lines.where(F.col("sale_id").isNotNull()).join(known, "sale_id", "left")
    nothing = {c: F.lit(None).cast(known.schema[c].dataType) for c in LINE_TICKET_COLUMNS}
    return keyed.unionByName(lines.where(F.col("sale_id").isNull()).withColumns(nothing))


def items_view(lines: DataFrame) -> DataFrame:
    """Stored lines with their ticket's store, local time and flags; no join is left to do."""
    return lines.withColumns({"date": F.col("sale_date"), "hour": F.hour("ts_local")}).withColumn("daypart", daypart(F.col("hour"))).select(
        *ITEMS_VIEW_COLUMNS
    )
