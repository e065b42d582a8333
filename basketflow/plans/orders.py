"""Jobs for the sales desk, from the order history of a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import order_history as oh
from basketflow.operators.interactions import CLEAN_INTERACTIONS_SQL, clean_interactions
from basketflow.sources.tables import OrderTables


def reorders_due(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """For every product a client buys repeatedly: when the next purchase is due, how
    late it is on ``as_of`` and how much the client usually takes."""
    return oh.reorders_due(clean_interactions(OrderTables.load(spark, data_dir), "created_at"), as_of)


def order_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products go together in orders, as rules that suggest an add-on for an order being written."""
    return oh.order_addons(clean_interactions(OrderTables.load(spark, data_dir)))


REORDERS_DUE_SQL = oh.REORDERS_DUE_SQL.format(clean=CLEAN_INTERACTIONS_SQL)
