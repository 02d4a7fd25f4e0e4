"""Estimate the effect of price on purchases per view, controlling for product and date.

The model is weighted least squares with product and date fixed effects. Demeaning by product
removes the product effects, so each block of products can be reduced to cross products of the
date indicators, price and rate. Spark sums these, leaving one linear system per category whose
size depends only on the number of dates. The solution is exact and needs no iteration.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    log,
    pmod,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tillscope.functions.metrics import is_event_type
from tillscope.functions.time import date_of
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import filter_timestamped_events
from tillscope.workspace import materialize

CELLS_PER_BLOCK = 50_000
# Minimum weighted residual sum of squares of the log price. Below it, the slope would be noise.
MIN_PRICE_VARIATION = 0.03
# Cross products are indexed by day number. These two sentinels sort after every date.
_PRICE, _RATE = 2**31 - 2, 2**31 - 1

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def aggregate_price_cells(events: DataFrame) -> DataFrame:
    """Compute ``views``, ``log_price`` and purchase ``rate`` per category, product and day.

    Cells with no views are dropped.
    """
    views = count_if(is_event_type("view"))
    view_price_sum = F.sum(when(is_event_type("view"), col("price"))).cast("double")
    return (
        filter_timestamped_events(events, "product_id", "category_code")
        .filter(is_event_type("view", "purchase") & (col("price") > 0))
        .groupBy("category_code", "product_id", unix_date(date_of()).alias("day"))
        .agg(
            views.alias("views"),
            log(try_divide(view_price_sum, views)).alias("log_price"),
            try_divide(count_if(is_event_type("purchase")), views).alias("rate"),
        )
        .filter(col("views") > 0)
    )


def _compute_cross_products(cells: pa.Table) -> pa.Table:
    """Return the non-zero upper triangle of a block's weighted, product-demeaned Gram matrix."""
    _, product_idx = np.unique(cells["product_id"].to_numpy(), return_inverse=True)
    days, day_idx = np.unique(cells["day"].to_numpy(), return_inverse=True)
    views = cells["views"].to_numpy().astype(float)
    product_views = np.bincount(product_idx, views)

    def demean(name: str) -> np.ndarray:
        values = cells[name].to_numpy()
        return (
            values
            - (np.bincount(product_idx, views * values) / product_views)[product_idx]
        )

    scaled_views = np.zeros((len(product_views), len(days)))
    scaled_views[product_idx, day_idx] = views / np.sqrt(product_views[product_idx])
    measures = np.array([demean("log_price"), demean("rate")])
    gram = np.zeros((len(days) + 2, len(days) + 2))
    gram[:-2, :-2] = (
        np.diag(np.bincount(day_idx, views)) - scaled_views.T @ scaled_views
    )
    gram[:-2, -2:] = np.transpose(
        [np.bincount(day_idx, views * measure) for measure in measures]
    )
    gram[-2:, -2:] = (measures * views) @ measures.T

    term_ids = np.append(days, [_PRICE, _RATE]).astype(np.int32)
    rows, columns = np.triu(gram).nonzero()
    category = pa.repeat(cells["category_code"][0], len(rows))
    entries = [category, term_ids[rows], term_ids[columns], gram[rows, columns]]
    return pa.table(entries, ["category_code", "row", "column", "value"])


def _fit_price_slope(entries: pa.Table) -> pa.Table:
    """Partial out the date effects and regress the purchase rate on the residual log price."""
    rows = entries["row"].to_numpy()
    columns = entries["column"].to_numpy()
    term_ids = np.unique(np.concatenate([rows, columns, [_PRICE, _RATE]]))
    gram = np.zeros((len(term_ids), len(term_ids)))
    gram[term_ids.searchsorted(rows), term_ids.searchsorted(columns)] = entries[
        "value"
    ].to_numpy()
    gram += np.triu(gram, 1).T
    # Date effects are identified only up to a constant; a tiny ridge term avoids a singular matrix.
    ridge = (1e-9 + 1e-13 * gram.max()) * np.eye(len(term_ids) - 2)
    date_effects = np.linalg.solve(gram[:-2, :-2] + ridge, gram[:-2, -2])
    variation, covariation = gram[-2, -2:] - date_effects @ gram[:-2, -2:]
    slope = covariation / variation if variation >= MIN_PRICE_VARIATION else None
    return entries.select(["category_code"])[:1].append_column(
        "slope", pa.array([slope], "double")
    )


def price_response(
    events: DataFrame, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Return ``num_cells`` and the ``slope`` of purchase rate on log price for each category.

    A slope of -0.05 means that a 10% price increase loses about 0.5 purchases per 100 views. It is
    null if prices barely vary after controlling for product and date. Cells are weighted by views.
    """
    cells = materialize(aggregate_price_cells(events))
    cell_counts = cells.groupBy("category_code").agg(count("*").alias("num_cells"))
    block_id = pmod(xxhash64("product_id"), ceil(col("num_cells") / cells_per_block))
    slopes = (
        null_safe_join(cells, cell_counts, ["category_code"])
        .withColumn("block", block_id)
        .groupBy("category_code", "block")
        .applyInArrow(
            _compute_cross_products,
            "category_code string, row int, column int, value double",
        )
        .groupBy("category_code", "row", "column")
        .agg(F.sum("value").alias("value"))
        .groupBy("category_code")
        .applyInArrow(_fit_price_slope, "category_code string, slope double")
    )
    return null_safe_join(cell_counts, slopes, ["category_code"], "left")
