"""Test the cleansing column expressions on individual input values."""

import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from starchart.feeds.resources import CATEGORIES
from starchart.functions.temporal import parse_date, parse_timestamp, timestamp_literal
from starchart.functions.text import WHITESPACE_CHARS, clean, digits
from starchart.sources.deliveries import run_label, run_label_column
from starchart.sources.tables import create_report_df


def assert_maps(spark, transform, cases: dict):
    input_df = create_report_df(spark, [[text] for text in cases], "text string")
    assert dict(input_df.select("text", transform(F.col("text"))).collect()) == cases


def test_whitespace_chars_match_python_isspace():
    assert set(WHITESPACE_CHARS) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_clean_trims_only_outer_whitespace_and_is_idempotent(spark):
    cases = {
        f"{WHITESPACE_CHARS}a \t b{WHITESPACE_CHARS}": "a \t b",
        WHITESPACE_CHARS: None,
        "": None,
        None: None,
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        # In UTF-8, these end in the same bytes as two of the whitespace characters.
        "\xc5\xe0": "\xc5\xe0",
    }
    assert_maps(spark, clean, cases)
    assert_maps(spark, lambda text: clean(clean(text)), cases)


def test_digits(spark):
    assert_maps(
        spark,
        digits,
        {"+1 (555) 01": "155501", "n/a": None, "\N{THAI DIGIT ONE}": None},
    )


def test_parse_date(spark):
    invalid = [
        "2001",
        "2001-02",
        "2001-2-3",
        "2001-02-30",
        "0000-01-01",
        "20010203",
        "",
        None,
    ]
    valid = {
        "2000-02-29": date(2000, 2, 29),
        " 2001-02-03 or so": date(2001, 2, 3),
        "2001-02-03T23:00:00-08:00": date(2001, 2, 3),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


def test_parse_timestamp(spark):
    invalid = [
        *(
            "2001-02",
            "04:05:06",
            "2001-02-30T01:00",
            "2001-02-03Z",
            "2001-02-03T",
            "soon",
            "",
        ),
        *(
            "2001-02-03T24:00",
            "2001-02-03T04:60",
            "2001-02-03T04:05:60",
            "2001-02-03T4:05",
        ),
        *(
            "2001-02-03T04:05.5",
            "2001-02-03T04:05:06.",
            "2001-02-03  04:05",
            "2001-02-03t04:05",
        ),
        *("2001-02-03T04+24", "2001-02-03T04+01:60", "2001-02-03T04:05:06 UTC", None),
    ]
    valid = {
        "2001-02-03": datetime(2001, 2, 3),
        "2001-02-03 04": datetime(2001, 2, 3, 4),
        "2001-02-03T04:05Z": datetime(2001, 2, 3, 4, 5),
        "2001-02-03T21:30:00-04:00": datetime(2001, 2, 4, 1, 30),
        "2001-02-03T04:05-0030": datetime(2001, 2, 3, 4, 35),
        "2001-02-03T04+23:59": datetime(2001, 2, 2, 4, 1),
        "1969-12-31T23:59:59.9999999+00": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
    }
    assert_maps(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_conform_categories(spark):
    cases = {
        " Environmental\t": "environment",
        "PET ALLERGY": "pet allergy",
        "pet  allergy": None,
    }
    assert_maps(spark, CATEGORIES.conform, cases | {"drug": None, None: None})


def test_vocabulary_can_be_extended(spark):
    extended_categories = CATEGORIES.extended(["latex"], {"Drug": "medication"})
    assert_maps(
        spark,
        extended_categories.conform,
        {"drug": "medication", "Latex": "latex", "food": "food"},
    )
    with pytest.raises(ValueError, match="medicine"):
        CATEGORIES.extended(synonyms={"drug": "medicine"})


@pytest.mark.parametrize(
    ("moment", "label"),
    [
        (datetime(2025, 3, 9, 2, 30), "20250309T023000"),
        (datetime(2025, 3, 9, 2, 30, 0, 120000), "20250309T023000.12"),
        (datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=2))), "20241231T220000"),
    ],
)
def test_run_label_matches_between_spark_and_python(spark, moment, label):
    timestamp_df = spark.range(1).select(timestamp_literal(moment).alias("moment"))
    assert (
        timestamp_df.select(run_label_column("moment")).first()[0]
        == run_label(moment)
        == label
    )
