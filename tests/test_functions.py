"""Column functions on hand-picked values, including the odd ones."""

import pytest

from salesmart.functions import (
    at_least_tiers,
    below_tiers,
    default_country,
    growth_pct,
    high_value_flag,
    normalize_phone,
    parse_int,
    parse_iso_date,
    parse_money,
    utc_date,
)
from salesmart.functions.tiers import CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr("v")).first()[0]


@pytest.mark.parametrize(
    "text,expected",
    [("1.005", 1.01), ("-1.005", -1.01), (" 250.00 ", 250.0), ("2646.375", 2646.38), ("7", 7.0),
     ("NaN", None), ("", None), ("abc", None), ("1,299.00", None), ("-", None), ("1e3", None),
     ("Infinity", None), (None, None)],
)
def test_parse_money(spark, text, expected):
    assert one(spark, parse_money, text) == expected


@pytest.mark.parametrize(
    "text,ok",
    [("2024-02-29", True), ("2023-02-29", False), ("2023-02-30", False), ("2023-7-4", False),
     ("14-07-2023", False), ("2023/07/14", False), ("n/a", False), ("", False), (" 2023-01-01", False)],
)
def test_parse_iso_date(spark, text, ok):
    assert (one(spark, parse_iso_date, text) is not None) == ok


@pytest.mark.parametrize("text,expected", [("3", 3), ("-1", -1), ("+2", 2), ("1.5", None), ("", None),
                                           ("two", None), (" 1", None), ("99999999999", None)])
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int, text) == expected


@pytest.mark.parametrize("text,expected", [("+91 (98) 76543210", "+919876543210"),
                                           ("098765-43210", "09876543210"), ("n/a", ""), (None, None)])
def test_normalize_phone(spark, text, expected):
    assert one(spark, normalize_phone, text) == expected


@pytest.mark.parametrize("text,expected", [(None, "IN"), (" us ", "US"), ("", ""), ("\tgb", "\tGB")])
def test_default_country(spark, text, expected):
    assert one(spark, default_country, text) == expected


def test_tiers_and_flags(spark):
    def seg(c):
        return at_least_tiers(c, CLV_SEGMENT_BOUNDS, CLV_SEGMENT_LABELS)

    for value, label in [(10000.0, "PLATINUM"), (9999.99, "GOLD"), (5000.0, "GOLD"), (1000.0, "SILVER"),
                         (999.99, "BRONZE"), (None, "BRONZE")]:
        assert one(spark, seg, value, "double") == label
    def tier(c):
        return below_tiers(c, (500, 2000), ("BUDGET", "MID", "PREMIUM"))

    for value, label in [(499.99, "BUDGET"), (500.0, "MID"), (1999.99, "MID"), (2000.0, "PREMIUM"), (None, "PREMIUM")]:
        assert one(spark, tier, value, "double") == label
    def flag(c):
        return high_value_flag(c, 1000)

    assert [one(spark, flag, v, "double") for v in (1000.0, 1000.01, None)] == [False, True, False]


def test_growth_and_utc_date(spark):
    df = spark.createDataFrame(
        [(1300.0, 10.0), (2956.5, 6087.49), (5.0, 0.0), (5.0, None), (-10.0, 20.0)], "a double, b double"
    )
    assert [r[0] for r in df.select(growth_pct("a", "b")).collect()] == [12900.0, -51.43, None, None, -150.0]
    ts = spark.sql("SELECT timestamp_micros(1704153599999999) AS t")
    assert str(ts.select(utc_date("t")).first()[0]) == "2024-01-01"
