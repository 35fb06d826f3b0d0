"""Test column expressions on well-formed and malformed text."""

import sys
import unicodedata
from datetime import date, datetime
from functools import partial

import pytest

from tests import store_model
from wanderlake.functions import text, values

CASES = {
    "fold": (
        text.fold,
        {
            "São BENTO": "sao bento",
            "Sa\N{COMBINING TILDE}o  Bento ": "sao  bento ",
            "İZMİR": "izmir",
            "Łódź Straße": "łodz straße",
            "ЙОШКАР": "иошкар",
            "": "",
        },
    ),
    "trim": (text.trim, {"\xa0\t a b\n\N{EM SPACE}": "a b", " ": ""}),
    "drop_icon": (
        text.drop_icon,
        {
            "⭐\xa0Overall Score": "Overall Score",
            "Air quality": "quality",
            "Fun": "Fun",
            "x ": "",
        },
    ),
    "tab_key": (
        text.tab_key,
        {"pros AND  cons": "ProsAndCons", "ProsAndCons": "Prosandcons"},
    ),
    "rank_number": (
        values.rank_number,
        {
            "4.5/5 (Rank #7)": 7,
            "(Rank #1) (Rank #02)\n(Rank #3)": 2,
            "\n(Rank #3)": None,
            "(Rank #2147483648)": None,
            "(Rank #-1)": None,
        },
    ),
    "bar_fraction": (
        values.bar_fraction,
        {"width: 85.5%": 0.855, "40": 0.4, "width:120 %": 1.2}
        | dict.fromkeys(
            ["width:", "width:auto", "width:85%;", "width:NaN", "width:1d", ""]
        ),
    ),
    "as_int": (
        partial(values.as_number, data_type="int"),
        {"004": 4, "+7": 7, "-3": -3}
        | dict.fromkeys(["", "n/a", "1.0", " 1", "1\n", "9" * 10]),
    ),
    "as_double": (
        partial(values.as_number, data_type="double"),
        {"5.5": 5.5, "-3": -3.0} | dict.fromkeys(["1,5", "1e3", "Infinity", "9" * 400]),
    ),
    "as_date": (
        values.as_date,
        dict.fromkeys(["2024-06-05", "2024-6-5"], date(2024, 6, 5))
        | dict.fromkeys(
            ["2024-02-30", "2024-06-05T10:00", "2024-06", "24-6-5", "0000-01-01", ""]
        ),
    ),
    "dollar_amount": (
        values.dollar_amount,
        {"$1,200 / month": 1200.0, " from $8.30 (was $9)": 8.3}
        | dict.fromkeys(["€950", "n/a", "$ 5", "US$, about $5"]),
    ),
    "leading_integer": (
        values.leading_integer,
        {"-3°C": -3, "80mm": 80, "2.5": 2} | dict.fromkeys(["–", " 4", "9" * 10]),
    ),
}


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    column_fn, expected = CASES[name]
    expected = expected | {None: None}
    assert evaluate(spark, column_fn, expected) == expected


def test_fold_matches_reference_for_all_foldable_characters(spark):
    characters = [
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) != "Cs"
    ]
    java_supported_chars = [
        c for c in characters if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    expected = {
        c: store_model.fold_case_and_accents(c)
        for c in java_supported_chars
        if store_model.fold_case_and_accents(c) != c
    }
    assert evaluate(spark, text.fold, expected) == expected


def test_hour_start_ignores_session_timezone_dst(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 45, 1)
    actual = evaluate(spark, values.hour_start, [dst_gap_timestamp], "timestamp_ntz")
    assert actual == {dst_gap_timestamp: datetime(2024, 3, 10, 2)}
