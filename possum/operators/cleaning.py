"""Cleaning of raw ticket and line rows into typed values.

Cleaning is row-local (no shuffle): it runs in the same stage as the scan.
Rows that cannot be loaded (no sale id, unparsable instant) are split off
with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.functions import (
    clean_text,
    parse_flag,
    parse_money,
    parse_optional_money,
    parse_timestamp,
    parse_truncated_int,
    product_key,
    squeeze_blank,
)
from possum.functions.parse import MONEY_TYPE, NUMBER_PATTERN
from possum.schemas import (
    LINE_COLUMNS,
    LINE_RAW_COLUMNS,
    TICKET_COLUMNS,
    TICKET_MONEY,
    TICKET_RAW_COLUMNS,
    TICKET_TAX_PARTS,
    TICKET_TEXT,
)

REASON_MISSING_ID = "missing_sale_id"
REASON_BAD_TS = "bad_ts"


def with_missing_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add absent export columns as NULL text, so later steps see one layout."""
    missing = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("string")


def ticket_values(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ticket values for every raw row, unparsable instants left NULL.

    Columns named in ``keep`` (a document id, say) pass through first.
    """
    df = with_missing_columns(raw, TICKET_RAW_COLUMNS)
    if "file_time" not in df.columns:
        df = df.withColumn("file_time", F.lit(None).cast("timestamp"))
    cols = {}
    for name in TICKET_TEXT:
        cols[name] = clean_text(_text(df, name))
    cols["ts"] = parse_timestamp(_text(df, "ts"))
    for name in TICKET_MONEY:
        cols[name] = parse_money(_text(df, name))
    for name in TICKET_TAX_PARTS:
        cols[name] = parse_optional_money(_text(df, name))
    cols["number_of_items"] = parse_truncated_int(_text(df, "number_of_items"))
    cols["voided"] = parse_flag(_text(df, "voided"))
    cols["refunded"] = parse_flag(_text(df, "refunded"))
    cols["source_file"] = _text(df, "source_file")
    cols["file_time"] = F.col("file_time").cast("timestamp")
    return df.select(*keep, *[cols[c].alias(c) for c in TICKET_COLUMNS])


def clean_tickets(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned ticket rows: non-blank sale id and a parsable instant; repeats kept."""
    return ticket_values(raw, keep).where(F.col("sale_id").isNotNull() & F.col("ts").isNotNull())


def reject_tickets(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows that cannot be loaded, with raw id and instant text and a reason."""
    df = with_missing_columns(raw, TICKET_RAW_COLUMNS)
    if "file_time" not in df.columns:
        df = df.withColumn("file_time", F.lit(None).cast("timestamp"))
    sale_id = _text(df, "sale_id")
    ts = _text(df, "ts")
    reason = (
        F.when(squeeze_blank(sale_id).isNull(), F.lit(REASON_MISSING_ID))
        .when(parse_timestamp(ts).isNull(), F.lit(REASON_BAD_TS))
    )
    return (
        df.select(
            *keep,
            sale_id.alias("sale_id"),
            ts.alias("ts"),
            _text(df, "source_file").alias("source_file"),
            F.col("file_time").cast("timestamp").alias("file_time"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


_RAW_ID = "_raw_sale_id"
_RAW_TS = "_raw_ts"


def split_tickets(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed values of every raw row plus its raw id and instant text.

    Feed the result to :func:`loadable_of` and :func:`rejects_of` to clean a
    batch once and split it into loadable rows and quarantined rows.
    """
    df = with_missing_columns(raw, TICKET_RAW_COLUMNS)
    df = df.withColumns({_RAW_ID: _text(df, "sale_id"), _RAW_TS: _text(df, "ts")})
    return ticket_values(df, keep=(*keep, _RAW_ID, _RAW_TS))


def loadable_of(values: DataFrame) -> DataFrame:
    """Rows of :func:`split_tickets` with a sale id and a parsable instant."""
    return values.where(F.col("sale_id").isNotNull() & F.col("ts").isNotNull()).drop(_RAW_ID, _RAW_TS)


def rejects_of(values: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of :func:`split_tickets` that cannot be loaded, with raw text and a reason."""
    reason = F.when(F.col("sale_id").isNull(), F.lit(REASON_MISSING_ID)).otherwise(F.lit(REASON_BAD_TS))
    return values.where(F.col("sale_id").isNull() | F.col("ts").isNull()).select(
        *keep,
        F.col(_RAW_ID).alias("sale_id"),
        F.col(_RAW_TS).alias("ts"),
        "source_file",
        "file_time",
        reason.alias("reason"),
    )


def clean_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned line rows with product key and coerced measures; repeats kept.

    ``product_id`` falls back to the cleaned product name (NULL as '') when the
    id is NULL or the export has no id column at all.
    """
    df = with_missing_columns(raw, LINE_RAW_COLUMNS)
    if "file_time" not in df.columns:
        df = df.withColumn("file_time", F.lit(None).cast("timestamp"))
    name = clean_text(_text(df, "product_name"))
    pid = F.coalesce(clean_text(_text(df, "product_id")), F.coalesce(name, F.lit("")))
    cols = {
        "line_item_id": clean_text(_text(df, "line_item_id")),
        "sale_id": clean_text(_text(df, "sale_id")),
        "product_id": pid,
        "product_name": name,
        "category": clean_text(_text(df, "category")),
        "quantity": parse_truncated_int(_text(df, "quantity")),
        "unit_price": parse_money(_text(df, "unit_price")),
        "total": parse_money(_text(df, "total")),
        "discount": parse_money(_text(df, "discount")),
        "promo_name": clean_text(_text(df, "promo_name")),
        "source_file": _text(df, "source_file"),
        "file_time": F.col("file_time").cast("timestamp"),
    }
    unit_cost_text = squeeze_blank(_text(df, "unit_cost"))
    cols["unit_cost"] = F.when(unit_cost_text.rlike(NUMBER_PATTERN), unit_cost_text.try_cast(MONEY_TYPE))
    out = df.select(*keep, *[cols[c].alias(c) for c in cols])
    out = out.withColumn("product_key", product_key(F.col("product_id")))
    return out.select(*keep, *LINE_COLUMNS).where(F.col("line_item_id").isNotNull())
