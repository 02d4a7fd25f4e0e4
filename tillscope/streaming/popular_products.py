"""Monthly ranking of best-selling products, refreshed after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.joins import upsert
from tillscope.operators.popularity import TOP_PRODUCTS, purchases_by_month
from tillscope.operators.prepare import parse_event_time
from tillscope.operators.ranking import top_with_ties
from tillscope.sources.committed_table import Batch, CommittedTable
from tillscope.streaming.job import AggregatingJob, build_raw_schema

_SCHEMA = "purchase_count bigint, product_id bigint, rank bigint, month string"


class PopularProductsJob(AggregatingJob):
    """Maintains the top ``k`` products per month by purchase count, including ties.

    Spark's state store holds the count for each product and month. Counts only increase, so a
    product can enter the ranking only in a batch that updates its count. It is therefore enough
    to rank the updated counts together with the previous ranking.
    """

    source_schema = build_raw_schema("event_time", "event_type", "product_id")

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_PRODUCTS):
        super().__init__(spark, folder)
        self._k = k
        self._ranking = CommittedTable(spark, f"{folder}/ranking", _SCHEMA)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return purchases_by_month(parse_event_time(raw_df), "product_id")

    def store(self, batch_df: DataFrame, batch: Batch) -> None:
        candidates_df = upsert(
            self._ranking.read().drop("rank"), batch_df, ["month", "product_id"]
        )
        self._ranking.replace(
            top_with_ties(candidates_df, "month", "purchase_count", self._k), batch
        )

    def result(self) -> DataFrame:
        return self._ranking.read()
