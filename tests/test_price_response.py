"""Test price response against a reference regression with product and date dummy variables."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_as_dict, connect_duckdb
from tests.logs import event
from tillscope.functions.time import DAY
from tillscope.models.price_response import MIN_PRICE_VARIATION, price_response
from tillscope.queries.common import EVENTS_SQL
from tillscope.sources.tables import load_events

CELLS_SQL = f"""
SELECT category_code, product_id, date, count(*) FILTER (event_type = 'view') AS views,
       count(paid) / views AS rate, ln(avg(amount) FILTER (event_type = 'view')) AS x
FROM {EVENTS_SQL}
WHERE amount > 0 AND date NOTNULL AND product_id NOTNULL AND category_code NOTNULL
GROUP BY 1, 2, 3 HAVING views > 0
"""


def reference_slope(cells):
    sqrt_weights = np.sqrt(cells.views.to_numpy())
    dummies = np.hstack(
        [pd.get_dummies(cells[name]) for name in ("product_id", "date")]
    )
    dummies = dummies * sqrt_weights[:, None]
    x = cells.x.to_numpy() * sqrt_weights
    residuals = x - dummies @ np.linalg.lstsq(dummies, x)[0]
    if residuals @ residuals < MIN_PRICE_VARIATION:
        return None
    return pytest.approx(
        residuals @ (cells.rate * sqrt_weights) / (residuals @ residuals), abs=1e-6
    )


@pytest.mark.parametrize("tables, block", [("shop_tables", 500), ("awkward_tables", 5)])
def test_slopes_match_weighted_least_squares(spark, request, tables, block):
    tables_dir = request.getfixturevalue(tables)
    categories = connect_duckdb(tables_dir).sql(CELLS_SQL).df().groupby("category_code")
    expected = {
        name: (len(cells), reference_slope(cells)) for name, cells in categories
    }
    result = price_response(load_events(spark, tables_dir), cells_per_block=block)
    assert collect_as_dict(result, "category_code", "num_cells", "slope") == expected


def test_slope_is_null_when_fixed_effects_absorb_price_variation(events_of):
    def make_cell_events(category, product, day, price, purchases):
        event_types = ["view"] * 10 + ["purchase"] * purchases
        return [
            event(day * DAY, event_type, 1, product, price, category_code=category)
            for event_type in event_types
        ]

    cells = [("one", 1, 0, 20.0, 1), ("one", 1, 1, 10.0, 6), ("one", 2, 0, 4.0, 2)]
    cells += [("one", 2, 1, 4.0, 4), ("all", 1, 0, 20.0, 1), ("all", 1, 1, 10.0, 6)]
    cells += [("all", 2, 0, 4.0, 2), ("all", 2, 1, 2.0, 4), ("lone", 1, 0, 1.0, 0)]
    result = price_response(
        events_of([row for cell in cells for row in make_cell_events(*cell)])
    )
    expected = {"one": pytest.approx(-0.3 / np.log(2)), "all": None, "lone": None}
    assert collect_as_dict(result, "category_code", "slope") == expected
