"""Order tables from CSV exports, read with declared schemas and encodings.

CSV is read with the table's declared schema (never inferred), the export's
character encoding, RFC 4180 quoting (a quote inside a field is doubled) and
multi-line fields allowed.  Rows that do not parse are not dropped silently:
they are returned apart with their raw text, so a job can write them to a
side output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.sources.tables import SCHEMAS, OrderTables

CORRUPT = "_corrupt_record"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


@dataclass
class CsvTable:
    path: str
    encoding: str = "UTF-8"


def read_csv(spark: SparkSession, name: str, src: CsvTable) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected rows) of one CSV table; rejected rows are
    (table, raw) with the text of the record that did not parse."""
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("encoding", src.encoding)
           .csv(src.path))
    # Parsing happens once; both outputs read the cached parse.
    raw = raw.persist()
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.lit(name).alias("table"),
                                                       F.col(CORRUPT).alias("raw"))
    return good, bad


def order_tables_from_csv(spark: SparkSession, sources: dict[str, CsvTable]) -> tuple[OrderTables, DataFrame]:
    """The four order tables from CSV (copies removed as for Parquet input) and
    all rejected rows."""
    parsed, rejected = {}, None
    for name in ("delivery_order_items", "delivery_orders", "client_accounts", "products"):
        good, bad = read_csv(spark, name, sources[name])
        parsed[name] = good
        rejected = bad if rejected is None else rejected.unionByName(bad)
    tables = OrderTables.from_frames(parsed["delivery_order_items"], parsed["delivery_orders"],
                                     parsed["client_accounts"], parsed["products"])
    return tables, rejected
