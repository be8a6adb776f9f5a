"""Store-local time: zone lookup, wall clock, calendar parts and dayparts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone used for stores missing from the directory or listed without a zone.
DEFAULT_TZ = "America/New_York"

# Daypart labels: hours 0-11, 12-16 and 17-23 of the local clock.
DAYPART_MORNING = "open-noon"
DAYPART_AFTERNOON = "noon-5"
DAYPART_EVENING = "5-close"


def store_key(location_name: Column) -> Column:
    """Matching key of a store name: trimmed and lower-cased."""
    return F.lower(F.trim(location_name))


def local_wall_time(ts: Column, tz: Column) -> Column:
    """Wall-clock time (``timestamp_ntz``) of a UTC instant in the zone ``tz``.

    Uses the IANA rules, so daylight saving is applied; two instants in the
    repeated autumn hour give the same wall time.
    """
    return F.convert_timezone(F.lit("UTC"), tz, ts.cast("timestamp_ntz"))


def calendar_key(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 UTC of the instant, rounded down."""
    seconds = F.unix_seconds(ts)
    return ((seconds - F.pmod(seconds, F.lit(60))) / F.lit(60)).cast("long")


def day_name(ts_local: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(ts_local, "EEEE")


def daypart(hour: Column) -> Column:
    """'open-noon' for hours 0 to 11, 'noon-5' for 12 to 16, else '5-close'."""
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when(hour < 12, F.lit(DAYPART_MORNING))
        .when(hour < 17, F.lit(DAYPART_AFTERNOON))
        .otherwise(F.lit(DAYPART_EVENING))
    )
