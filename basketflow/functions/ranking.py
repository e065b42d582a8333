"""Ranking helpers: per-group top-n and global positions without a one-task window.

``top_n`` uses ``row_number`` over a per-group window; Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most n
rows per group and a hot group never reaches the final sort whole.

``running_positions`` gives every row its position in a global order (or in
the order within a key) without ``Window.orderBy`` over the whole table, which
Spark runs in a single task.  Rows are range-partitioned and sorted, positions
are counted inside each range partition, and a small table of per-partition
totals (one row per partition and key) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.sources.warehouse import materialize


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int | Column,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them 1..k.

    ``order`` must end with a unique tie-breaker so the result is deterministic.
    ``n`` may be a column (a per-row limit), which disables the partial limit.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    limit = F.lit(n) if isinstance(n, int) else n
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= limit))


def running_positions(df: DataFrame, spark: SparkSession, keys: Sequence[str],
                      order: Sequence[str], weight: str | None = None,
                      label: str = "positions") -> DataFrame:
    """Add ``_before``: the total weight (row count when ``weight`` is None) of the
    rows that come before each row within its key, in ascending ``order``.

    ``order`` must make rows unique within a key.  The range-partitioned input
    is written once so every later step sees the same partition layout.
    """
    w_col = F.col(weight) if weight else F.lit(1)
    staged = (df.withColumn("_w", w_col.cast("long"))
              .repartitionByRange(*keys, *order)
              .withColumn("_pid", F.spark_partition_id()))
    staged = materialize(staged, spark, label)
    local = Window.partitionBy("_pid", *keys).orderBy(*order)
    staged = staged.withColumn("_run", F.sum("_w").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = staged.groupBy("_pid", *keys).agg(F.sum("_w").alias("_tot"))
    by_key = Window.partitionBy(*keys).orderBy("_pid") if keys else Window.orderBy("_pid")
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(
            by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per (range partition, key): bounded by partitions x keys, safe to broadcast.
    out = staged.join(F.broadcast(offsets.select("_pid", *keys, "_off")), ["_pid", *keys])
    return (out.withColumn("_before", F.col("_off") + F.col("_run") - F.col("_w"))
            .drop("_pid", "_w", "_run", "_off"))


def dense_codes(ids: DataFrame, spark: SparkSession, id_col: str, code_col: str = "code",
                label: str = "codes") -> DataFrame:
    """Code every distinct non-null id by the number of smaller ids: 0..n-1, no gaps."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    coded = running_positions(distinct, spark, [], [id_col], label=label)
    return coded.select(id_col, F.col("_before").cast("int").alias(code_col))
