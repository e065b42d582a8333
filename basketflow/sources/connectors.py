"""Where the three input roles come from: SQL databases, lake tables, CSV or Parquet.

A source is chosen by the scheme of its URI:

* ``postgresql://`` / ``postgres://`` - a JDBC database; each role is a SQL
  query run by the database (``spark.read.format("jdbc")`` with the query
  text, optionally split into parallel range reads on a numeric column);
* ``spark://`` - tables of the Spark catalog; each role is Spark SQL run with
  named parameters (``spark.sql(query, args=...)``);
* ``csv://<folder>`` - one CSV file or folder per role below the folder;
* ``parquet://<folder>`` - one Parquet table per role below the folder.

Each role (interactions, items, users) has a configured query (or path); a
query given with the call wins over the configured one, and a role with
neither is an error.  Credentials come from the caller, never from code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.sources.csv_source import CSV_OPTIONS

ROLES = ("interactions", "items", "users")
# Role columns and their canonical names.
DEFAULT_ROLE_COLUMNS = {"user": "client_id", "item": "product_id", "rating": "quantity"}


@dataclass
class RoleQueries:
    """Configured query text (or path) per role."""

    interactions: str | None = None
    items: str | None = None
    users: str | None = None

    def choose(self, role: str, override: str | None = None) -> str:
        """The query of ``role``: the call's override, else the configured one."""
        if role not in ROLES:
            raise ValueError(f"unknown role '{role}'; known: {list(ROLES)}")
        text = override or getattr(self, role)
        if not text:
            raise ValueError(f"no query configured or given for role '{role}'")
        return text


@dataclass
class Source:
    spark: SparkSession
    uri: str
    queries: RoleQueries = field(default_factory=RoleQueries)
    options: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)

    @property
    def kind(self) -> str:
        return source_kind(self.uri)

    def run(self, query: str, params: dict | None = None) -> DataFrame:
        """Run one query (or read one path) on this source."""
        kind = self.kind
        if kind == "jdbc":
            return jdbc_query(self.spark, self.uri, query, params, self.options)
        if kind == "spark":
            return self.spark.sql(query, args=params or {})
        base = self.uri.split("://", 1)[1].rstrip("/")
        path = query if query.startswith("/") or "://" in query else f"{base}/{query}"
        schema = self.schemas.get(query)
        if kind == "csv":
            reader = self.spark.read.options(**CSV_OPTIONS)
            if "encoding" in self.options:
                reader = reader.option("encoding", self.options["encoding"])
            reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
            return reader.csv(path)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def role(self, role: str, query: str | None = None, params: dict | None = None) -> DataFrame:
        return self.run(self.queries.choose(role, query), params)

    def load_roles(self, interactions: str | None = None, items: str | None = None,
                   users: str | None = None) -> dict[str, DataFrame]:
        """The three role tables (lazy DataFrames)."""
        given = {"interactions": interactions, "items": items, "users": users}
        return {r: self.role(r, given[r]) for r in ROLES}

    def named_queries(self, queries: dict[str, str], params: dict | None = None) -> dict[str, DataFrame]:
        """Many named queries, each to its own table."""
        return {name: self.run(q, params) for name, q in queries.items()}


def source_kind(uri: str) -> str:
    scheme = urlparse(uri).scheme.lower()
    if scheme in ("postgresql", "postgres"):
        return "jdbc"
    if scheme in ("spark", "csv", "parquet"):
        return scheme
    raise ValueError(f"unsupported source '{scheme}'; use postgresql, spark, csv or parquet")


def sql_literal(value) -> str:
    """A parameter value as a SQL literal (strings quoted, quotes doubled)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def bind(query: str, params: dict | None) -> str:
    """Replace ``:name`` parameters by literals, in one pass.

    Quoted strings and names, ``::type`` casts and values already put in stay as they are.
    """
    def value(m: re.Match) -> str:
        return sql_literal(params[m["name"]]) if m["name"] in (params or {}) else m[0]

    return re.sub(r"""'(?:[^']|'')*'|"[^"]*"|::|:(?P<name>[A-Za-z_]\w*)""", value, query)


def jdbc_query(spark: SparkSession, uri: str, query: str, params: dict | None = None,
               options: dict | None = None) -> DataFrame:
    """Run ``query`` on a JDBC database.  With ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` in ``options`` the query is read as a
    subquery in parallel ranges of that column."""
    opts = dict(options or {})
    url = "jdbc:postgresql://" + uri.split("://", 1)[1]
    reader = spark.read.format("jdbc").option("url", url)
    text = bind(query, params)
    if "partitionColumn" in opts:
        reader = reader.option("dbtable", f"({text}) AS q")
    else:
        reader = reader.option("query", text)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def rename_roles(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename role columns to canonical names, e.g. {"user_col": "client_id"}."""
    present = {k: v for k, v in (mapping or {}).items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def numeric_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, other) column names, from the schema alone (no scan)."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return numeric, [c for c in df.columns if c not in numeric]


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.drop(*columns)


def find_item(items: DataFrame, item_id: int, id_col: str = "id") -> DataFrame:
    """The item row of one id (a pushed-down filter on the items table)."""
    return items.where(F.col(id_col) == F.lit(item_id))
