"""Row-level rules: name cleaning, contact email, channel, register remap, bulk units."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockroom.functions.sales import convert_quantity, remap_register, sales_channel
from stockroom.functions.text import clean_name, contact_email
from stockroom.rules import DEFAULT_RULES as R


def one(spark, col, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).first().out


# The names below are made up for the test.
@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("mary-jane  o'neil", "Mary-Jane O'Neil"),
        ("  JOHN\tSMITH ", " John Smith "),
        ("anne-marie o'brien-smythe", "Anne-Marie O'Brien-Smythe"),
        ("2nd floor", "2nd Floor"),
        ("josei̇ros nelis", "Josei̇Ros Nelis"),
        ("haßul paani", "Haßul Paani"),
        ("", ""),
        (None, None),
    ],
)
def test_clean_name(spark, raw, cleaned):
    assert one(spark, clean_name("v"), raw) == cleaned


@pytest.mark.parametrize(
    "email, name, out",
    [
        (None, "Ann", None),
        ("", "Ann Lee", "Ann Lee@NOMAIL"),
        ("", None, "@NOMAIL"),
        (" Ann@X.COM ", "Ann", " ann@x.com "),
    ],
)
def test_contact_email(spark, email, name, out):
    df = spark.createDataFrame([(email, name)], "e STRING, n STRING")
    assert df.select(contact_email("e", "n").alias("o")).first().o == out


@pytest.mark.parametrize(
    "label, channel",
    [("Web Online", "eComm"), ("web online", "B&M"), ("Online ", "B&M"), (None, "B&M"), ("Cash", "B&M")],
)
def test_sales_channel(spark, label, channel):
    assert one(spark, sales_channel("v", R), label) == channel


def test_register_remap_only_online_sales_of_the_online_register(spark):
    rows = [
        (R.online_register, "Shop Online"),
        (R.online_register, "Cash"),
        ("other", "Shop Online"),
        (None, "Shop Online"),
    ]
    df = spark.createDataFrame(rows, "r STRING, l STRING")
    got = [x.o for x in df.select(remap_register("r", "l", R).alias("o")).collect()]
    assert got == [R.web_register, R.online_register, "other", None]


def test_bulk_quantity_is_divided_exactly(spark):
    df = spark.createDataFrame(
        [(R.bulk_product, "80.00000"), (R.bulk_product, "1"), ("x", "3.50000"), (R.bulk_product, None)],
        "p STRING, q STRING",
    )
    got = [x.o for x in df.select(convert_quantity("p", "q", R).alias("o")).collect()]
    assert got == [Decimal("0.125"), Decimal("0.0015625"), Decimal("3.5"), None]
    assert str(df.select(convert_quantity("p", "q", R).alias("o")).schema["o"].dataType) == "DecimalType(26,12)"


def test_amount_texts_read_as_equal_numbers(spark):
    from stockroom.functions.values import amount

    df = spark.createDataFrame([("7",), ("7.00000",), ("",), (None,)], "v STRING")
    got = [x.o for x in df.select(amount("v").alias("o")).collect()]
    assert got[0] == got[1] == Decimal("7") and got[2] is None and got[3] is None


def test_round_half_away_from_zero(spark):
    from stockroom.functions.values import round_half_away

    vals = ["2.5", "-2.5", "0.5", "-0.5", "1.49", "-1.51"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "v DECIMAL(26,12)")
    assert [r.o for r in df.select(round_half_away("v").alias("o")).collect()] == [3, -3, 1, -1, 1, -2]
