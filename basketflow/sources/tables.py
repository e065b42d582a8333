"""Declared schemas and readers for the raw tables.

Tables are read with a declared schema (no inference), so a column of the
wrong type fails at read time instead of deep inside a job, and the Parquet
scan prunes columns and pushes filters.  Raw order lines and orders may hold
re-sent copies of a row (same id, same values); ``lines`` and ``orders``
return them once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KV = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

SCHEMAS: dict[str, T.StructType] = {
    "delivery_order_items": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("delivery_order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
    ]),
    "delivery_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]),
    "client_accounts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("minimal_price", T.DoubleType()),
        T.StructField("usd_cost", T.DoubleType()),
        T.StructField("mnx_cost_no_iva", T.DoubleType()),
        T.StructField("sales_no_taxes", T.DoubleType()),
        T.StructField("sales_with_taxes", T.DoubleType()),
    ]),
    "workflow_definitions": T.StructType([
        T.StructField("workflow_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("nodes", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("processing_function", T.StringType()),
            T.StructField("fields", _KV),
        ]))),
        T.StructField("connections", T.ArrayType(T.StructType([
            T.StructField("from_node", T.StringType()),
            T.StructField("from_output", T.StringType()),
            T.StructField("to_node", T.StringType()),
            T.StructField("to_input", T.StringType()),
        ]))),
        T.StructField("initial_data", _KV),
        T.StructField("saved_at", T.TimestampType()),
    ]),
    "execution_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("workflow_id", T.LongType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("result", T.StringType()),
    ]),
    "rec_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("filter_already_liked", T.BooleanType()),
        T.StructField("items_to_exclude", T.ArrayType(T.LongType())),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "node_catalog": T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("processing_function", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("types", T.ArrayType(T.StringType())),
            T.StructField("connection_count", T.IntegerType()),
            T.StructField("merge", T.StringType()),
        ]))),
        T.StructField("outputs", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("types", T.ArrayType(T.StringType())),
        ]))),
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("required", T.BooleanType()),
        ]))),
    ]),
    "port_compat": T.StructType([
        T.StructField("from_type", T.StringType()),
        T.StructField("to_type", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class OrderTables:
    """The four raw tables of the order domain, re-sent copies removed.

    ``lines`` and ``orders`` drop repeated rows by id (copies are identical, so
    any one is kept); the deduplication is a map-side combined aggregation, so a
    row re-sent many times never piles up in one task.
    """

    lines: DataFrame
    orders: DataFrame
    clients: DataFrame
    products: DataFrame
    raw_lines: DataFrame
    raw_orders: DataFrame

    def distinct_lines(self, *non_null: str) -> DataFrame:
        """Lines with the given columns non-null, once per id.  The filter runs
        before the deduplication (copies pass or fail together), so it reaches
        the Parquet scan and fewer rows are shuffled."""
        return _filtered(self.raw_lines, non_null).dropDuplicates(["id"])

    def distinct_orders(self, *non_null: str) -> DataFrame:
        """Orders with the given columns non-null, once per id."""
        return _filtered(self.raw_orders, non_null).dropDuplicates(["id"])

    @staticmethod
    def load(spark: SparkSession, data_dir: str) -> "OrderTables":
        return OrderTables.from_frames(
            read_table(spark, data_dir, "delivery_order_items"),
            read_table(spark, data_dir, "delivery_orders"),
            read_table(spark, data_dir, "client_accounts"),
            read_table(spark, data_dir, "products"),
        )

    @staticmethod
    def from_frames(lines: DataFrame, orders: DataFrame, clients: DataFrame,
                    products: DataFrame) -> "OrderTables":
        return OrderTables(
            lines=lines.dropDuplicates(["id"]),
            orders=orders.dropDuplicates(["id"]),
            clients=clients,
            products=products,
            raw_lines=lines,
            raw_orders=orders,
        )


def _filtered(df: DataFrame, non_null) -> DataFrame:
    for name in non_null:
        df = df.where(F.col(name).isNotNull())
    return df


def read_definitions_json(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Workflow definitions stored as JSON documents (one per file, multi-line
    allowed) read with the declared schema: (parsed definitions, documents that
    do not parse, with their raw text)."""
    corrupt = "_corrupt_record"
    schema = T.StructType(SCHEMAS["workflow_definitions"].fields + [T.StructField(corrupt, T.StringType())])
    raw = (spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", corrupt).json(folder)
           .withColumn("_source", F.input_file_name())).persist()
    good = raw.where(F.col(corrupt).isNull() & F.col("workflow_id").isNotNull()).drop(corrupt, "_source")
    bad = raw.where(F.col(corrupt).isNotNull() | F.col("workflow_id").isNull()).select(
        F.col("_source").alias("source"), F.col(corrupt).alias("raw"))
    return good, bad
