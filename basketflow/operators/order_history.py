"""What past orders tell about the next ones: when a client reorders, and what goes together."""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.sources.warehouse import materialize

PURCHASE_DAYS = 3   # from which on a product counts as bought repeatedly
ORDERS_PER_RULE = 100   # a rule holds in at least one of so many orders


def utc_day(time: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def reorders_due(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """When each client's next purchase of a product is due, from order lines with the
    ``created_at`` of their order.

    The usual interval and quantity are medians over the days on which more was bought
    than returned.  ``days_overdue`` counts from the due day to ``as_of``, by default the
    latest day of any line.  Lines are summed by day before they meet their pair's others,
    so one pair has at most a row for each day.
    """
    spark, pair = lines.sparkSession, ["client_id", "product_id"]
    days = materialize(lines.groupBy(*pair, utc_day(F.col("created_at")).alias("day")).agg(
        F.sum("quantity").alias("quantity")), spark, "purchase-days")
    as_of = as_of or days.agg(F.max("day")).first()[0]
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(*pair).orderBy("day")))
    due = days.where(F.col("quantity") > 0).withColumn("gap", gap).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_days"), F.max("day").alias("last_day"),
        F.median("gap").alias("interval_days"), F.median("quantity").alias("usual_quantity"),
    ).where(F.col("n_days") >= PURCHASE_DAYS).withColumn(
        "due_day", F.date_add("last_day", F.floor(F.col("interval_days") + 0.5).cast("int")))
    return due.withColumn("days_overdue", F.datediff(F.lit(as_of).cast("date"), "due_day"))


def order_addons(lines: DataFrame) -> DataFrame:
    """Rules "orders that hold all of ``given`` also hold ``addon``", for product sets of any size.

    An order is the set of products of which it delivers more than it takes back.  Sets
    in at least one of ``ORDERS_PER_RULE`` orders are found by parallel pattern growth; every
    such set gives a rule for each of its products.
    """
    spark = lines.sparkSession
    orders = materialize(
        lines.groupBy("delivery_order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
        .where(F.col("quantity") > 0).groupBy("delivery_order_id").agg(F.collect_list("product_id").alias("items")),
        spark, "order-products")
    n = orders.count()
    least = max(1, -(-n // ORDERS_PER_RULE))
    # Half an order less than the least number: the learner rounds its share up again.
    patterns = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(n, 1)).fit(orders).freqItemsets
    sets = materialize(patterns.select(F.sort_array("items").alias("items"), F.col("freq").alias("n")), spark, "order-patterns")
    rules = sets.where(F.size("items") > 1).select(F.explode("items").alias("addon"), "items", F.col("n").alias("n_orders")).select(
        F.array_remove("items", F.col("addon")).alias("given"), "addon", "n_orders")
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("addon"), F.col("n").alias("n_addon"))
    confidence = F.col("n_orders") / F.col("n_given")
    return rules.join(sets.select(F.col("items").alias("given"), F.col("n").alias("n_given")), "given").join(alone, "addon").select(
        "given", "addon", "n_orders", confidence.alias("confidence"), (confidence * n / F.col("n_addon")).alias("lift"))


# Reference SQL (DuckDB): {clean} stands for the clean interactions.
REORDERS_DUE_SQL = """
WITH d AS (SELECT i.client_id, i.product_id, o.created_at::DATE AS day, sum(i.quantity) AS quantity
           FROM ({clean}) i JOIN (SELECT DISTINCT id, created_at FROM delivery_orders) o ON o.id = i.delivery_order_id
           GROUP BY ALL),
     g AS (SELECT *, day - lag(day) OVER (PARTITION BY client_id, product_id ORDER BY day) AS gap FROM d WHERE quantity > 0),
     r AS (SELECT client_id, product_id, count(*) AS n_days, max(day) AS last_day, median(gap)::DOUBLE AS interval_days,
                  median(quantity) AS usual_quantity FROM g GROUP BY ALL HAVING count(*) >= 3)
SELECT *, last_day + floor(interval_days + 0.5)::INTEGER AS due_day,
       ((SELECT max(day) FROM d) - (last_day + floor(interval_days + 0.5)::INTEGER))::INTEGER AS days_overdue FROM r
"""
