"""Cohort retention, RFM scores and linked accounts."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import accounts, customers
from tillscope.queries.common import PURCHASES_SQL, cast_amounts_to_double
from tillscope.sources.tables import load_events

_BUYS_SQL = (
    f"(SELECT * FROM {PURCHASES_SQL} WHERE ts IS NOT NULL AND user_id IS NOT NULL)"
)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spending for cohorts defined by first-purchase month."""
    return cast_amounts_to_double(
        customers.cohort_retention(load_events(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
WITH buys AS (
    SELECT *, min(month) OVER buyer AS cohort_month,
           date_diff('month', min(date_trunc('month', ts)) OVER buyer, ts) AS months_since
    FROM {_BUYS_SQL} WINDOW buyer AS (PARTITION BY user_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM buys GROUP BY 1)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT user_id) AS buyers,
       buyers / cohort_size AS retention, sum(paid)::DOUBLE AS spending
FROM buys JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_amounts_to_double(
        customers.buyer_rfm_scores(load_events(spark, data_dir))
    )


BUYER_RFM_SCORES_SQL = f"""
WITH buyers AS (
    SELECT user_id, max(max(date)) OVER () - max(date) AS recency_days, count(*) OVER () AS n,
           count(DISTINCT date) AS purchase_days, coalesce(sum(paid), 0) AS spent
    FROM {_BUYS_SQL} GROUP BY user_id
)
SELECT user_id, recency_days, purchase_days, spent::DOUBLE AS spending,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS r_score,
       1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // n AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n AS m_score
FROM buyers
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions."""
    return accounts.linked_accounts(load_events(spark, data_dir))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE logins AS (SELECT DISTINCT user_session, user_id FROM shop_events),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM logins a JOIN logins b USING (user_session) WHERE a.user_id <> b.user_id
),
reach AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spending, treating linked accounts as one customer."""
    return cast_amounts_to_double(accounts.top_customers(load_events(spark, data_dir)))


TOP_CUSTOMERS_SQL = f"""
SELECT coalesce(group_id, user_id) AS customer_id, coalesce(group_size, 1) AS accounts,
       sum(paid)::DOUBLE AS spending
FROM {PURCHASES_SQL} LEFT JOIN ({LINKED_ACCOUNTS_SQL}) USING (user_id)
WHERE user_id IS NOT NULL GROUP BY 1, 2 ORDER BY sum(paid) DESC NULLS LAST, 1 LIMIT 10
"""
