"""Column functions: the exact average ticket, display text, trimmed codes."""

from decimal import Decimal as D

import pytest

from storeledger.functions.codes import exact_ratio2, is_flag
from storeledger.functions.formats import brl, count_text, kg_text, tender_text

NBSP = "\u00a0"


@pytest.mark.parametrize(
    "value, count, expected",
    [
        ("220.04", 3, "73.35"),
        ("0.05", 2, "0.03"),
        ("-0.05", 2, "-0.03"),
        ("0.05", -2, "-0.03"),
        ("2.01", 2, "1.01"),
        ("100.00", 20001, "0.00"),
        ("-7.00", -3, "2.33"),
        ("0.00", 5, "0.00"),
        ("10.00", 0, None),
        (None, 3, None),
    ],
)
def test_exact_ratio_rounds_once_half_away_from_zero(spark, value, count, expected):
    df = spark.createDataFrame([(D(value) if value else None, count)], "v decimal(38,2), n bigint")
    got = df.select(exact_ratio2("v", "n").alias("r")).first().r
    assert got == (D(expected) if expected else None)


@pytest.mark.parametrize(
    "value, expected",
    [
        ("1234.5", "R$" + NBSP + "1.234,50"),
        ("-1234.5", "-R$" + NBSP + "1.234,50"),
        ("0.125", "R$" + NBSP + "0,12"),
        ("0.135", "R$" + NBSP + "0,14"),
        ("1234567.891", "R$" + NBSP + "1.234.567,89"),
        ("0", "R$" + NBSP + "0,00"),
        (None, None),
    ],
)
def test_brl_text(spark, value, expected):
    df = spark.createDataFrame([(D(value) if value else None,)], "v decimal(38,4)")
    assert df.select(brl("v").alias("t")).first().t == expected


def test_tender_text_shows_zero_for_non_positive(spark):
    df = spark.createDataFrame([(D("-5"),), (D("0"),), (D("5"),), (None,)], "v decimal(38,2)")
    texts = [r.t for r in df.select(tender_text("v").alias("t")).collect()]
    assert texts == ["R$ 0,00", "R$ 0,00", "R$" + NBSP + "5,00", None]


def test_count_and_kilo_text_use_english_separators(spark):
    df = spark.createDataFrame([(1234, D("1234.5"))], "n bigint, q decimal(38,2)")
    row = df.select(count_text("n").alias("c"), kg_text("q").alias("k")).first()
    assert (row.c, row.k) == ("1,234", "1,234.50 Kg")


def test_flags_ignore_trailing_spaces_but_not_case(spark):
    df = spark.createDataFrame([("S",), ("S  ",), ("s",), (None,), ("N",)], "f string")
    assert [r.y for r in df.select(is_flag("f").alias("y")).collect()] == [True, True, False, None, False]
