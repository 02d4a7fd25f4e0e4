"""Identity resolution: link accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillscope.operators.activity import TOP_USERS
from tillscope.operators.components import find_connected_components
from tillscope.operators.joins import null_safe_join
from tillscope.operators.prepare import purchases
from tillscope.operators.ranking import top_overall
from tillscope.workspace import materialize


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group users who share sessions, directly or transitively, under their lowest user id.

    Each user in a session gets one edge to its lowest user id, rather than to every other user.
    """
    session_users = materialize(
        events.select("user_session", "user_id").dropna().distinct()
    )
    shared_sessions = materialize(
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("low"), F.max("user_id").alias("top"))
        .filter(col("low") < col("top"))
    )
    edges = (
        null_safe_join(session_users, shared_sessions, ["user_session"])
        .filter(col("user_id") > col("low"))
        .select(col("user_id").alias("high"), "low")
        .distinct()
    )
    members = find_connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return null_safe_join(members, group_sizes, ["group_id"])


def top_customers(events: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` customers by spending, treating linked accounts as one customer.

    ``customer_id`` is the customer's lowest user id. Purchases with a null user id are excluded.
    """
    spending = (
        purchases(events)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("price").alias("spending"))
    )
    customers = (
        spending.join(linked_accounts(events), "user_id", "left")
        .groupBy(coalesce("group_id", "user_id").alias("customer_id"))
        .agg(
            coalesce(F.max("group_size"), lit(1)).alias("accounts"),
            F.sum("spending").alias("spending"),
        )
    )
    return top_overall(customers, "spending", "customer_id", k)
