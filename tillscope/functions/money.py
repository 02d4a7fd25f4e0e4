"""Monetary expressions. Decimals keep sums exact and ties independent of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillscope.functions.columns import as_column
from tillscope.functions.metrics import is_event_type
from tillscope.schema import PRICE_TYPE


def to_price(column: Column | str) -> Column:
    """Round a number half up to cents, returning null if it is non-finite or overflows."""
    return as_column(column).try_cast(PRICE_TYPE)


def parse_price(text: Column) -> Column:
    """Parse a string as a price rounded half up to cents, returning null if it is not numeric."""
    # An exponent like 1e-999999999 makes even try_cast to decimal throw.
    has_negative_exponent = text.contains("e-") | text.contains("E-")
    # Require a trailing digit: the cast to double also accepts Java suffixes, as in 1e-2d.
    via_double = when(text.rlike(r"[0-9]\s*$"), to_price(text.try_cast("double")))
    return when(has_negative_exponent, via_double).otherwise(to_price(text))


def amount_paid(price: Column | str = "price") -> Column:
    """Return the price for purchase events and null otherwise."""
    return when(is_event_type("purchase"), as_column(price))
