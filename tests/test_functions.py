"""Column functions: cleaning, parsing, keys and store time on edge-case values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from possum.functions import (
    calendar_key,
    clean_text,
    daypart,
    local_wall_time,
    location_id,
    parse_flag,
    parse_money,
    parse_optional_money,
    parse_timestamp,
    parse_truncated_int,
    product_key,
    staff_key,
)


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_runs_of_letters(spark):
    got = _one(spark, ["in-store", "o'neil", "3.5g og KUSH", "  ", None, "\tIN STORE\n", "e0412", "0073"], clean_text)
    assert got == ["In-Store", "O'Neil", "3.5G Og Kush", None, None, "In Store", "E0412", "0073"]


def test_title_case_of_short_and_odd_texts(spark):
    """Texts made up to lie on both sides of the short way for a single run of letters."""
    texts = ["li10000000175", "PICKUP", "  pick-up ", "42", "7up", "ab 1 ", "a b", "élan VITAL", "x\t", "-", "\x01a"]
    assert _one(spark, texts, clean_text) == [
        "Li10000000175", "Pickup", "Pick-Up", "42", "7Up", "Ab 1", "A B", "Élan Vital", "X", "-", "\x01A",
    ]


def test_numbers_and_flags_read_their_text_once(spark):
    """Spark works out a column anew wherever an expression repeats it, millions of times in a load."""
    for parse in (parse_money, parse_truncated_int, parse_flag):
        assert str(parse(F.col("raw_text"))).count("raw_text") == 1


def test_money_rule(spark):
    got = _one(spark, ["12.5", " 12.50 ", "-48.00", "$5", "NaN", "", None, "12"], parse_money)
    assert got == [Decimal("12.5000"), Decimal("12.5000"), Decimal("-48.0000"), Decimal(0), Decimal(0), Decimal(0),
                   Decimal(0), Decimal("12.0000")]


def test_optional_money_keeps_null(spark):
    assert _one(spark, [None, "1.25", "x"], parse_optional_money) == [None, Decimal("1.2500"), Decimal(0)]


def test_truncated_quantities(spark):
    assert _one(spark, ["2.7", "x", "NaN", "", "3.0", "-2.7", None], parse_truncated_int) == [2, 0, 0, 0, 3, -2, 0]


def test_flags(spark):
    got = _one(spark, ["true", "TRUE", "t", "Yes", "y", "1", "false", "0", "", None, "False"], parse_flag)
    assert got == [True, True, True, True, True, True, False, False, False, False, False]


def test_timestamp_forms(spark):
    got = _one(
        spark,
        [
            "2025-10-01T21:46:30Z",
            "2025-10-01 21:46:30",
            "2025-10-01T17:46:30-04:00",
            "2025-10-01T21:46:30.250Z",
            "10/01/2025 21:46:30",
            "10/1/2025 21:46",
            "2025-10-01T21:46Z",
            "n/a",
            "pending",
            "",
            None,
            "2025-02-30T10:00:00Z",
        ],
        parse_timestamp,
    )
    base = dt.datetime(2025, 10, 1, 21, 46, 30)
    assert got[:3] == [base, base, base]
    assert got[3] == dt.datetime(2025, 10, 1, 21, 46, 30, 250000)
    assert got[4] == base
    assert got[5] == dt.datetime(2025, 10, 1, 21, 46)
    assert got[6] == dt.datetime(2025, 10, 1, 21, 46)
    assert got[7:] == [None] * 5


def test_store_time_and_calendar_keys(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 9, 2, 3, 59),), (dt.datetime(2025, 11, 2, 5, 30),), (dt.datetime(2025, 11, 2, 6, 30),)],
        "ts timestamp",
    )
    rows = df.select(
        local_wall_time(F.col("ts"), F.lit("America/New_York")).alias("l"), calendar_key(F.col("ts")).alias("k")
    ).collect()
    assert rows[0]["l"] == dt.datetime(2025, 9, 1, 23, 59)
    # The repeated autumn hour: same wall time, keys one hour apart.
    assert rows[1]["l"] == rows[2]["l"] == dt.datetime(2025, 11, 2, 1, 30)
    assert rows[2]["k"] - rows[1]["k"] == 60


def test_dayparts(spark):
    got = _one(spark, [0, 11, 12, 16, 17, 23], daypart, "int")
    assert got == ["open-noon", "open-noon", "noon-5", "noon-5", "5-close", "5-close"]


def test_keys(spark):
    assert _one(spark, ["A001", "A002", None], staff_key) == ["c7d1b283cf", "8159e60b64", "unknown"]
    assert _one(spark, ["Columbus", "Cincinnati", None, "  columbus "], location_id) == [
        507111213, 711065672, 1513726959, 507111213,
    ]
    assert _one(spark, ["P001", "P002", "P003"], product_key) == ["dc3a2358d3", "9693c81ac9", "84a7ff6f9c"]
