"""Surrogate keys recomputed from cleaned values, so facts need no lookups.

Each key is a prefix of the SHA-1 hex digest of the UTF-8 text; the same
value always gives the same key, in every batch and on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location ids are the first 8 hex digits taken modulo this prime (2^31 - 1).
LOCATION_MODULUS = 2147483647


def staff_key(staff_id: Column) -> Column:
    """First 10 hex digits of SHA-1 of the cleaned cashier id; 'unknown' if NULL.

    The digest is unsalted: it hides the raw id from casual readers of shared
    tables but is not anonymisation.
    """
    return F.coalesce(F.substring(F.sha1(staff_id.cast("binary")), 1, 10), F.lit("unknown"))


def location_id(location_name: Column) -> Column:
    """Stable integer id of a store from its trimmed, lower-cased name (NULL as '')."""
    name = F.coalesce(F.lower(F.trim(location_name)), F.lit(""))
    prefix = F.substring(F.sha1(name.cast("binary")), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("long"), F.lit(LOCATION_MODULUS)).cast("int")


def product_key(product_id: Column) -> Column:
    """First 10 hex digits of SHA-1 of the product id text."""
    return F.substring(F.sha1(product_id.cast("binary")), 1, 10)
