"""Tests for how the audit identifies duplicates. All rows are synthetic, including corrupt ones."""

from itertools import product

from pyspark.sql.functions import unhex

from tests.compare import collect_sorted_rows
from tests.logs import event
from tillscope.operators.quality import duplicate_audit
from tillscope.schema import EVENT_KEY_COLUMNS


def collect_audit_counts(raw_df):
    return collect_sorted_rows(
        duplicate_audit(raw_df), "month", "num_rows", "distinct_rows", "max_copies"
    )


def test_values_shifted_between_columns_are_not_duplicates(raw_of):
    texts = [None, "", ",", "-1", "null", "a", "a,", ",a", "a,1,a", "1,a"]
    ids = [None, 1, 11]
    rows = [
        event(
            category_code=category_code,
            brand=brand,
            product=product_id,
            category_id=category_id,
        )
        for category_code, brand, product_id, category_id in product(
            texts, texts, ids, ids
        )
    ]
    duplicates = [{**row, "log_file": "other.csv"} for row in rows]
    assert collect_audit_counts(raw_of(rows + duplicates)) == [
        ("2020-01", 1800, 900, 2)
    ]


def test_compares_all_key_columns_with_null_safe_equality(raw_of):
    full_row = event(category_id=1, category_code="a", brand="a")
    rows = [
        full_row,
        dict.fromkeys(full_row),
        *({**full_row, column: None} for column in EVENT_KEY_COLUMNS),
    ]
    assert collect_audit_counts(raw_of(rows * 3)) == [
        ("2020-01", 27, 9, 3),
        (None, 6, 2, 3),
    ]


def test_prices_are_compared_as_unrounded_numbers(raw_of):
    prices = [
        0.0,
        -0.0,
        float("nan"),
        -float("nan"),
        None,
        float("inf"),
        0.3,
        0.1 + 0.2,
    ]
    rows = [event(0, "purchase", price=price) for price in prices]
    assert collect_audit_counts(raw_of(rows)) == [("2020-01", 8, 6, 2)]


def test_invalid_utf8_is_compared_byte_for_byte(raw_of):
    raw_df = raw_of(
        [event(brand=hex_value) for hex_value in ("fe", "ff", "ff", "efbfbd")]
    )
    invalid_df = raw_df.withColumn("brand", unhex("brand").cast("string"))
    assert collect_audit_counts(invalid_df) == [("2020-01", 4, 3, 2)]
