"""Parsing of export text into typed values.

Every rule is strict and total: text either matches the expected shape or
falls back to a fixed default, so ANSI mode never raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from possum.functions.text import WHITE_SPACE

MONEY_TYPE = "decimal(18,4)"

# An optional minus, digits and optional decimals: 12, 12.5, -48.00.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
_PADDING = f"[{WHITE_SPACE}]*"
_PADDED_NUMBER = rf"^{_PADDING}(-?[0-9]+(?:\.[0-9]+)?){_PADDING}$"
# ISO-8601 date and time, 'T' or space, optional seconds and fraction, optional zone.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}:[0-9]{2})?$"
# The usual form, which needs no repair: all parts but the fraction are there.
_FULL_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# US style month/day/year with hours and minutes, optional seconds; always UTC.
_US = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"
# Words that mean a flag is set; anything else (blank included) is not set.
_TRUE = rf"(?i)^{_PADDING}(true|t|yes|y|1){_PADDING}$"


def _number_text(col: Column) -> Column:
    """The number without white space around it; '' for any other text."""
    return F.regexp_extract(col, _PADDED_NUMBER, 1)


def parse_money(col: Column) -> Column:
    """Money text to decimal(18,4); anything that is not a plain number is 0."""
    value = _number_text(col).try_cast(MONEY_TYPE)
    return F.coalesce(value, F.lit(0).cast(MONEY_TYPE))


def parse_optional_money(col: Column) -> Column:
    """As :func:`parse_money`, but a missing value stays NULL."""
    return F.when(col.rlike(f"[^{WHITE_SPACE}]"), parse_money(col))


def parse_truncated_int(col: Column) -> Column:
    """A number truncated toward zero ('2.7' -> 2); anything else is 0."""
    value = _number_text(col).try_cast("decimal(38,10)").try_cast("int")
    return F.coalesce(value, F.lit(0))


def parse_flag(col: Column) -> Column:
    """True only for true, t, yes, y or 1 in any case."""
    return F.coalesce(col.rlike(_TRUE), F.lit(False))


def parse_timestamp(col: Column) -> Column:
    """Sale instant from export text, as a UTC ``timestamp``; NULL if unparsable.

    ISO text honours its 'Z' or +-hh:mm offset and means UTC without one;
    ``MM/DD/YYYY hh:mm[:ss]`` is UTC. Text without a zone gets an explicit
    'Z', so the result never depends on the session time zone.
    """
    text = F.trim(col, F.lit(WHITE_SPACE))
    with_seconds = F.regexp_replace(text, r"^(.{10}.[0-9]{2}:[0-9]{2})($|[Zz+-])", "$1:00$2")
    iso = F.upper(F.regexp_replace(with_seconds, r"^(.{19}(\.[0-9]+)?)$", "$1Z"))
    us = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("M/d/yyyy H:mm[:ss] xxx"))
    return (
        F.when(col.rlike(_FULL_ISO), col.try_cast("timestamp"))
        .when(text.rlike(_ISO), iso.try_cast("timestamp"))
        .when(text.rlike(_US), us)
    )
