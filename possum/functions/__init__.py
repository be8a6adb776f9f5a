"""Column expressions: text cleaning, value parsing, keys and store time.

Everything here builds native Catalyst expressions, so cleaning runs inside
the JVM and keeps whole-stage code generation; no Python runs per row.
"""

from possum.functions.calendar import (
    DEFAULT_TZ,
    calendar_key,
    day_name,
    daypart,
    local_wall_time,
    store_key,
)
from possum.functions.keys import location_id, product_key, staff_key
from possum.functions.parse import (
    parse_flag,
    parse_money,
    parse_optional_money,
    parse_timestamp,
    parse_truncated_int,
)
from possum.functions.text import clean_text, squeeze_blank, title_case

__all__ = [
    "DEFAULT_TZ",
    "calendar_key",
    "clean_text",
    "day_name",
    "daypart",
    "local_wall_time",
    "location_id",
    "parse_flag",
    "parse_money",
    "parse_optional_money",
    "parse_timestamp",
    "parse_truncated_int",
    "product_key",
    "squeeze_blank",
    "staff_key",
    "store_key",
    "title_case",
]
