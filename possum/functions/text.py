"""Text cleaning shared by every export column.

Exports are typed by hand at the till: names arrive in any case and padded
with spaces, tabs or newlines. Cleaning trims all white space, turns blanks
into NULL and title-cases each run of letters, so ``in-store``, ``IN-STORE``
and ``  In-Store `` are one value and hashed keys stay stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters stripped from both ends: ASCII controls used as
# spacing, and the Unicode space separators.
WHITE_SPACE = (
    " \t\n\r\f\v\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Maximal runs of letters, or of anything that is not a letter.
_RUNS = r"(\p{L}+|\P{L}+)"
# Plain ASCII text with letters at its start only, as most ids and many names are.
_ONE_RUN = r"^(?=[!-~])[A-Za-z]*+[ -@\[-`{-~]*+\z"


def squeeze_blank(col: Column) -> Column:
    """Trim white space (tabs and newlines too); blank text becomes NULL."""
    trimmed = F.trim(col, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", trimmed)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap`` this capitalises after any non-letter, as in
    ``3.5g og KUSH`` -> ``3.5G Og Kush`` and ``o'neil`` -> ``O'Neil``.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def clean_text(col: Column) -> Column:
    """Trim, blank to NULL, then title-case.

    Text with a single run of letters needs no splitting into runs, which costs far more than the rest.
    """
    text = F.trim(col)
    cased = F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substring(text, 2, 1 << 30)))
    return F.when(text.rlike(_ONE_RUN), cased).otherwise(title_case(squeeze_blank(col)))
