"""Data-quality checks on landed exports and the loaded star schema.

Each check is a grouped aggregate or a keyed anti/semi join; none collects
ids to the driver. The only driver-side values are the two ends of the date
span in :func:`missing_store_days`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions import clean_text, store_key
from possum.operators.dedup import row_digest
from possum.schemas import TICKET_COLUMNS


def conflicting_reexports(tickets: DataFrame) -> DataFrame:
    """Sales exported more than once with different content, and the winning file.

    Versions are distinct cleaned rows ignoring source file and landing
    time (NULL equals NULL). The winner uses the load's precedence. Most sales
    are exported once; counting rows per sale finds the others, and only their
    rows are compared.
    """
    repeated = tickets.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    tickets = tickets.join(repeated, "sale_id", "left_semi")
    content = [c for c in TICKET_COLUMNS if c not in ("source_file", "file_time")]
    winner = F.max(F.struct(F.col("file_time"), F.col("source_file"), row_digest(content).alias("_d")))
    return (
        tickets.groupBy("sale_id")
        .agg(
            F.count_distinct(F.struct(*[F.col(c) for c in content if c != "sale_id"])).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            winner.alias("_win"),
            F.min("file_time").alias("first_time"),
            F.max("file_time").alias("last_time"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "sale_id", "versions", "files", F.col("_win.source_file").alias("winning_file"),
            "first_time", "last_time",
        )
    )


def ticket_line_reconciliation(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Tickets whose subtotal, discount or item count disagree with their lines."""
    sums = (
        lines.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.sum("total").alias("line_subtotal"),
            F.sum("discount").alias("line_discount"),
            F.sum("quantity").cast("long").alias("line_items"),
        )
    )
    joined = sales.select("sale_id", "subtotal", "discount_amount", "number_of_items").join(sums, "sale_id", "inner")
    off = (
        (F.abs(F.col("subtotal") - F.col("line_subtotal")) > F.lit(0.01))
        | (F.abs(F.col("discount_amount") - F.col("line_discount")) > F.lit(0.01))
        | (F.col("number_of_items").cast("long") != F.col("line_items"))
    )
    return joined.where(off).select(
        "sale_id", "subtotal", "line_subtotal", "discount_amount", "line_discount", "number_of_items", "line_items"
    )


def unknown_store_names(tickets: DataFrame, directory: DataFrame) -> DataFrame:
    """Cleaned store names without a directory entry (NULL included), with counts."""
    known = directory.select(store_key(F.col("location_name")).alias("_k")).distinct()
    unmatched = tickets.join(known, F.lower(tickets["location_name"]) == known["_k"], "left_anti")
    return unmatched.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sale_id").alias("tickets")
    )


def missing_store_days(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Open store-days in the sales date span without any ticket of that store.

    The span's two ends are one aggregate row; store-days are generated per
    directory row with ``sequence`` and compared by an anti join.
    """
    span = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return directory.select("store_code", F.lit(None).cast("date").alias("date")).limit(0)
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    first = F.greatest(F.col("opened_on"), lo)
    last = F.when(F.col("closed_on").isNull(), hi).otherwise(F.least(hi, F.date_sub(F.col("closed_on"), 1)))
    days = (
        directory.select(
            "store_code",
            store_key(F.col("location_name")).alias("_k"),
            F.when(first <= last, F.sequence(first, last)).alias("_days"),
        )
        .select("store_code", "_k", F.explode("_days").alias("date"))
    )
    seen = (
        sales.where(F.col("location_name").isNotNull())
        .select(store_key(F.col("location_name")).alias("_k"), "date")
        .distinct()
    )
    return days.join(seen, ["_k", "date"], "left_anti").select("store_code", "date")


def late_arrivals(timed_tickets: DataFrame, min_days: int = 2) -> DataFrame:
    """Raw rows and tickets per store and landing delay of ``min_days`` or more."""
    delay = F.datediff(F.to_date(F.col("file_time")), F.col("date")).alias("delay_days")
    return (
        timed_tickets.select("location_name", "sale_id", delay)
        .where(F.col("delay_days") >= min_days)
        .groupBy("location_name", "delay_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sale_id").alias("tickets"))
    )


def product_name_conflicts(raw_lines: DataFrame) -> DataFrame:
    """SKUs (cleaned product_id as exported) seen under more than one name or category."""
    rows = raw_lines.select(
        clean_text(F.col("line_item_id").cast("string")).alias("line_item_id"),
        clean_text(F.col("product_id").cast("string")).alias("product_id"),
        clean_text(F.col("product_name").cast("string")).alias("product_name"),
        clean_text(F.col("category").cast("string")).alias("category"),
    ).where(F.col("line_item_id").isNotNull() & F.col("product_id").isNotNull())
    return (
        rows.groupBy("product_id")
        .agg(
            F.count_distinct(F.struct("product_name", "category")).alias("_pairs"),
            F.array_sort(F.collect_set("product_name")).alias("names"),
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("_pairs") > 1)
        .select("product_id", "names", "categories", "lines")
    )


def refund_chain_roots(sales: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Walk refund links back to the original sale.

    Frontier iteration: each pass moves every unfinished walk one link by a
    join on sale_id, and keeps the tickets it has visited so a revisit ends
    the walk as a cycle. Passes stop when no walk is left, so their number is
    the longest chain, not the number of tickets. Each pass's frontier is
    checkpointed to keep the lineage short.
    """
    tickets = sales.select("sale_id", "original_sale_id", "date")
    links = tickets.select(
        F.col("sale_id").alias("_cur"), F.col("original_sale_id").alias("_next"), F.col("date").alias("_date")
    )
    starts = sales.where(F.col("refunded") & F.col("original_sale_id").isNotNull()).select(
        "sale_id",
        F.col("original_sale_id").alias("_target"),
        F.array(F.col("sale_id")).alias("_seen"),
        F.lit(None).cast("string").alias("root_sale_id"),
        F.lit(None).cast("date").alias("root_date"),
        F.lit(0).alias("depth"),
    )
    finished = []
    active = starts
    while True:
        step = active.join(links, active["_target"] == links["_cur"], "left")
        missing = F.col("_cur").isNull()
        revisit = ~missing & F.array_contains(F.col("_seen"), F.col("_cur"))
        step = step.withColumn("_state", F.when(missing, F.lit("missing")).when(revisit, F.lit("cycle")).otherwise(F.lit("step")))
        moved = step.where(F.col("_state") == "step").select(
            "sale_id",
            F.col("_next").alias("_target"),
            F.array_append(F.col("_seen"), F.col("_cur")).alias("_seen"),
            F.col("_cur").alias("root_sale_id"),
            F.col("_date").alias("root_date"),
            (F.col("depth") + 1).alias("depth"),
        )
        stopped = step.where(F.col("_state") != "step").select(
            "sale_id", "root_sale_id", "depth", (F.col("_state") == "cycle").alias("cycle"), "root_date"
        )
        ended_here = moved.where(F.col("_target").isNull()).select(
            "sale_id", "root_sale_id", "depth", F.lit(False).alias("cycle"), "root_date"
        )
        active = moved.where(F.col("_target").isNotNull())
        if checkpoint:
            active = active.checkpoint()
            stopped = stopped.checkpoint()
            ended_here = ended_here.checkpoint()
        finished.extend([stopped, ended_here])
        if active.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("sale_id", "root_sale_id", F.col("depth").cast("int"), "cycle", "root_date")
