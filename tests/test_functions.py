"""Tests for the time and money column expressions."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_as_dict, collect_sorted_rows
from tillscope.functions.money import parse_price, to_price
from tillscope.functions.time import (
    HOUR,
    date_of,
    floor_time,
    month_of,
    parse_time,
    to_seconds,
)


def evaluate(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return collect_as_dict(
        df.withColumn("result", function(col("text"))), "text", "result"
    )


def parse_time_strict(text):
    if not re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text[:19])))
    except ValueError:
        return None


def test_parse_time_matches_strict_regex_parser(spark):
    # Fuzz valid timestamps with every single-position mutation, plus random multi-position ones.
    rng = random.Random(3)
    alphabet = [*"01269-:+. TZ\t/", "", "00", "\N{ARABIC-INDIC DIGIT ONE}"]
    valid = [
        "2020-02-29 23:59:59 UTC",
        "2019-11-30 10:10:10.5",
        "2019-01-01 01:01:01+05:00",
    ]

    def mutate(text, position, replacement):
        return text[:position] + replacement + text[position + 1 :]

    texts = {
        mutate(text, pos, c) for text in valid for pos in range(20) for c in alphabet
    }
    for _ in range(30_000):
        text = rng.choice(valid)
        for _ in range(rng.randint(2, 4)):
            text = mutate(text, rng.randrange(20), rng.choice(alphabet))
        texts.add(text)
    texts = [
        text for text in texts if not text.startswith("0000")
    ]  # Python has no year 0

    parsed = evaluate(spark, parse_time, texts)
    assert {
        text: time for text, time in parsed.items() if time != parse_time_strict(text)
    } == {}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "zone, text",
    [
        ("America/New_York", "2020-03-08 02:30:10"),
        ("Pacific/Kiritimati", "1994-12-31 12:30:10"),
        ("Asia/Kathmandu", "1969-12-31 23:30:10"),
    ],
)
def test_time_functions_ignore_session_timezone_and_ansi_mode(
    spark, configure, ansi, zone, text
):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    time = parse_time(lit(f"{text} +08:00"))
    expected = datetime.fromisoformat(text)
    result = spark.range(1).select(
        time, date_of(time), month_of(time), floor_time(time, HOUR), to_seconds(time)
    )
    seconds = (expected - datetime(1970, 1, 1)).total_seconds()
    hour = expected.replace(minute=0, second=0)
    assert collect_sorted_rows(result) == [
        (expected, expected.date(), text[:7], hour, seconds)
    ]


def test_parse_price_from_strings(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 2 ": "2",
        "1e3": "1000",
        "15E-3": "0.02",
    }
    valid["1e-999999999"] = "0"
    invalid = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "12,50",
        "1e16",
        "1e999999999",
        "sale-item",
    ]
    expected = {text: Decimal(price) for text, price in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parse_price, expected) == expected


def test_to_price_from_doubles(spark):
    expected = {
        "2.675": Decimal("2.68"),
        "0.004": Decimal(0),
        "NaN": None,
        "1e16": None,
    }
    assert (
        evaluate(spark, lambda text: to_price(text.cast("double")), expected)
        == expected
    )
