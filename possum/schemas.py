"""Column lists of the cleaned exports, the star schema and the views.

Tables are written with these exact columns so that every batch and every
reload lines up by name.
"""

from __future__ import annotations

# Cleaned ticket rows, one per landed row.
TICKET_COLUMNS = [
    "sale_id", "ts", "location_name", "order_type", "subtotal", "discount_amount",
    "tax_amount", "total", "number_of_items", "staff_id", "voided", "refunded",
    "customer_type", "original_sale_id", "excise_tax", "local_tax", "state_tax",
    "source_file", "file_time",
]
# Raw text columns a sales export may carry.
TICKET_RAW_COLUMNS = [c for c in TICKET_COLUMNS if c not in ("file_time",)]
TICKET_TEXT = ["sale_id", "location_name", "order_type", "staff_id", "customer_type", "original_sale_id"]
TICKET_MONEY = ["subtotal", "discount_amount", "tax_amount", "total"]
TICKET_TAX_PARTS = ["excise_tax", "local_tax", "state_tax"]

# Rejected raw ticket rows.
REJECT_COLUMNS = ["sale_id", "ts", "source_file", "file_time", "reason"]

# Ticket fact, one current row per sale.
SALES_FACT_COLUMNS = [
    "sale_id", "calendar_key", "tz", "ts_local", "sale_date", "location_id", "location_name",
    "staff_key", "order_type", "subtotal", "discount_amount", "tax_amount", "total",
    "number_of_items", "voided", "refunded", "discount_rate", "customer_type",
    "original_sale_id", "excise_tax", "local_tax", "state_tax",
]
# Precedence of a stored row: newer file_time, then greater source_file, then digest.
PRECEDENCE_COLUMNS = ["_file_time", "_source_file", "_row_digest"]

# Cleaned line rows.
LINE_COLUMNS = [
    "line_item_id", "sale_id", "product_key", "product_id", "product_name", "category",
    "quantity", "unit_price", "total", "discount", "promo_name", "unit_cost",
    "source_file", "file_time",
]
LINE_RAW_COLUMNS = [
    "line_item_id", "sale_id", "product_id", "product_name", "category", "quantity",
    "unit_price", "total", "discount", "promo_name", "unit_cost", "source_file",
]
LINE_TEXT = ["line_item_id", "sale_id", "product_id", "product_name", "category", "promo_name"]
LINE_FACT_COLUMNS = [c for c in LINE_COLUMNS if c not in ("source_file", "file_time")]

# What a stored line knows of its ticket; ``sale_date`` is the date that both are stored under.
LINE_TICKET_COLUMNS = ["location_id", "location_name", "order_type", "ts_local", "voided", "refunded", "sale_date"]

DIM_LOCATION_COLUMNS = ["location_id", "location_name", "tz"]
DIM_CALENDAR_COLUMNS = ["calendar_key", "tz", "ts_local", "date", "hour", "day_of_week", "daypart"]
DIM_STAFF_COLUMNS = ["staff_id", "staff_key"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category"]

SALES_VIEW_COLUMNS = [
    "sale_id", "calendar_key", "tz", "ts_local", "date", "hour", "day_of_week", "daypart",
    "location_id", "location_name", "staff_key", "staff_id", "order_type", "subtotal",
    "discount_amount", "tax_amount", "total", "number_of_items", "voided", "refunded",
    "discount_rate", "customer_type", "original_sale_id", "excise_tax", "local_tax", "state_tax",
]
STAFF_FREE_VIEW_COLUMNS = [c for c in SALES_VIEW_COLUMNS if c != "staff_id"]
ITEMS_VIEW_COLUMNS = LINE_FACT_COLUMNS + [
    "location_id", "location_name", "order_type", "ts_local", "date", "hour", "daypart",
    "voided", "refunded",
]

SALES_VIEW_NAME = "v_sales_enriched"
STAFF_FREE_VIEW_NAME = "v_sales_shared"
ITEMS_VIEW_NAME = "v_items_enriched"
