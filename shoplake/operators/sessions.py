"""Click sessions next to orders: which visit led to an order, and how far visits get.

All functions take valid decoded events, one per message id. Events without a
session id belong to no visit and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_orders(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Every stored transaction with the user's latest click at or before it.

    Clicks and orders are put on one timeline that is cut by user and day, so
    a very busy user is spread over as many groups as there are days. What an
    order finds on its own day comes from that day's group; otherwise it gets
    the last click of the nearest earlier day, of which there is one per user
    and day.
    """
    click = F.struct(F.col("event_time").alias("click_time"), "message_id", "session_id", "event_type")
    # Both uses of the timeline below need these three, and only clicks that are
    # filtered alike for both are decoded once.
    usable = F.col("session_id").isNotNull() & F.col("user_id").isNotNull() & F.to_date("event_time").isNotNull()
    visits = (events.where(usable)
              .select("user_id", F.col("event_time").alias("at"), click.alias("click")))
    order = F.struct("transaction_id", "merchant_id", "amount")
    orders = fact.select("user_id", F.col("transaction_timestamp").alias("at"), order.alias("order"))
    timeline = (visits.unionByName(orders, allowMissingColumns=True)
                .withColumn("day", F.to_date("at")))

    # At equal times clicks come before orders, the greatest message id last.
    so_far = (Window.partitionBy("user_id", "day")
              .orderBy("at", F.col("order").isNotNull(), "click.message_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (timeline.withColumn("today", F.last("click", ignorenulls=True).over(so_far))
                .where(F.col("order").isNotNull()))
    earlier_days = (Window.partitionBy("user_id").orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = (timeline.groupBy("user_id", "day").agg(F.max("click").alias("last_click"))
               .select("user_id", "day", F.last("last_click", ignorenulls=True).over(earlier_days).alias("before"))
               .where(F.col("before").isNotNull()))
    return (same_day.join(carried, ["user_id", "day"], "left")
            .withColumn("found", F.coalesce("today", "before"))
            .select("order.transaction_id", "user_id", "order.merchant_id", "order.amount",
                    F.col("at").alias("transaction_timestamp"),
                    "found.session_id", "found.event_type", "found.click_time"))


def checkout_funnel(events: DataFrame) -> DataFrame:
    """Sessions per day of their first event, and how many viewed, then carted, then checked out.

    A session checks out when one of its cart events lies between its first
    view and its last checkout, both included.
    """
    kind = F.lower("event_type")

    def time_of(name: str):
        return F.when(kind == name, F.col("event_time"))

    session = Window.partitionBy("user_id", "session_id")
    steps = (events.where(F.col("session_id").isNotNull())
             .select("user_id", "session_id", "event_time", time_of("add_to_cart").alias("cart"),
                     F.min(time_of("view_item")).over(session).alias("viewed"),
                     F.max(time_of("checkout")).over(session).alias("checkout")))
    per_session = (steps.groupBy("user_id", "session_id")
                   .agg(F.to_date(F.min("event_time")).alias("session_date"),
                        F.max(F.col("viewed").isNotNull()).alias("viewed"),
                        F.max(F.col("cart") >= F.col("viewed")).alias("carted"),
                        F.max(F.col("cart").between(F.col("viewed"), F.col("checkout"))).alias("checked_out")))
    return (per_session.groupBy("session_date")
            .agg(F.count("*").alias("sessions"),
                 *[F.count_if(F.col(c)).alias(c) for c in ("viewed", "carted", "checked_out")]))
