import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import clean_name, exact_ratio, is_valid_email, line_revenue, parse_order_date


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_line_revenue_is_exact_and_signed(spark):
    data = [(3, Decimal("10.05"), Decimal("15.00")), (-2, Decimal("50.00"), Decimal("10.00")),
            (None, Decimal("1.00"), Decimal("0.00")), (1, Decimal("10.00"), Decimal("120.00"))]
    got = one(spark, line_revenue(), data, "quantity int, unit_price decimal(12,2), discount_percent decimal(5,2)")
    assert got == [Decimal("25.627500"), Decimal("-90.000000"), None, Decimal("-2.000000")]


@pytest.mark.parametrize("raw,expected", [
    ("  blue v-neck  ", "Blue V-Neck"),
    ("o'neil 4k tv", "O'Neil 4K Tv"),
    ("tOp SOUNDBAR QA-19", "Top Soundbar Qa-19"),
    ("\n\tüBER kettle ", "Über Kettle"),
    ("2-in-1 mixer", "2-In-1 Mixer"),
    ("", ""),
    (None, None),
])
def test_clean_name(spark, raw, expected):
    got = one(spark, clean_name("n"), [(raw,)], "n string")[0]
    assert got == expected
    again = one(spark, clean_name("n"), [(got,)], "n string")[0]
    assert again == got


@pytest.mark.parametrize("email,valid", [
    ("a@b.co", True), ("josé@b.co", True), ("a..b@x.y.com", True), ("A_B-C@Mail.Example", True),
    ("name@mail.com\n", True), ("a+x@b.co", False), ("ab.co", False), ("a@b", False), (None, False),
    ("a b@c.co", False), ("a@b.co\r", False), ("a@b.co ", False), ("", False),
])
def test_email_shape(spark, email, valid):
    assert one(spark, is_valid_email("e"), [(email,)], "e string")[0] is valid


@pytest.mark.parametrize("text,expected", [
    ("2023-03-04 10:11:12", dt.datetime(2023, 3, 4, 10, 11, 12)),
    ("2023-03-04", dt.datetime(2023, 3, 4)),
    ("04-03-2023", dt.datetime(2023, 3, 4)),
    ("4-3-2023", dt.datetime(2023, 3, 4)),
    (" 2024-03-04 \t", dt.datetime(2024, 3, 4)),
    ("2024-2-29 1:2:3", dt.datetime(2024, 2, 29, 1, 2, 3)),
    ("31-02-2024", None), ("2024/03/04", None), ("2024-03-04T10:00:00", None), ("04-03-24", None),
    ("unknown", None), ("", None), (None, None), ("0000-00-00 00:00:00", None),
    ("2024-01-01 24:00:00", None), ("2024-01-01 10:60:00", None), ("2024-01-01 10:00:60", None),
    ("20240-01-01", None),
])
def test_parse_order_date(spark, text, expected):
    assert one(spark, parse_order_date("d"), [(text,)], "d string")[0] == expected


def test_exact_ratio_rounds_half_away_from_zero(spark):
    data = [(1, 8), (-1, 8), (1, 0), (None, 3), (2, 3), (1005, 100000)]
    got = one(spark, exact_ratio(F.col("a"), F.col("b"), 2, scale=100), data, "a long, b long")
    assert got == [12.5, -12.5, None, None, 66.67, 1.01]
