"""Features of the purchase-quantity regressor and their preparation.

Per-client and per-product aggregates are grouped sums with map-side partial
aggregation; the training rows join them back to every interaction.  Scaling
statistics are one-row global aggregates joined as a broadcast constant row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.joins import broadcast_if_small
from basketflow.functions.quantiles import approx_quantiles, unpivot, weighted_quantiles

CLIENT_FEATURES = ["total_quantity", "avg_quantity", "std_quantity", "n_purchases",
                   "total_spent", "avg_price", "max_price"]
PRODUCT_FEATURES = ["total_sold", "avg_quantity", "std_quantity", "n_buyers", "avg_price",
                    "min_price", "max_price", "minimal_price"]
# Feature order of the regressor: client features, then product features.
FEATURES = [f"u_{c}" for c in CLIENT_FEATURES] + [f"i_{c}" for c in PRODUCT_FEATURES]
# Without a unit price only the quantity features exist (4 per side).
QUANTITY_CLIENT_FEATURES = CLIENT_FEATURES[:4]
QUANTITY_PRODUCT_FEATURES = PRODUCT_FEATURES[:4]


def _std(col: str) -> Column:
    """Sample standard deviation, 0 for a single row."""
    return F.coalesce(F.stddev_samp(col), F.lit(0.0))


def client_features(inter: DataFrame) -> DataFrame:
    """Per client: quantity sum, mean and sample deviation, row count, plain sum,
    mean and maximum of unit prices (the price features only when the
    interactions carry a unit price)."""
    aggs = [F.sum("quantity").alias("total_quantity"), F.avg("quantity").alias("avg_quantity"),
            _std("quantity").alias("std_quantity"), F.count(F.lit(1)).alias("n_purchases")]
    if "unit_price" in inter.columns:
        aggs += [F.sum("unit_price").alias("total_spent"), F.avg("unit_price").alias("avg_price"),
                 F.max("unit_price").alias("max_price")]
    return inter.groupBy("client_id").agg(*aggs)


def product_features(inter: DataFrame) -> DataFrame:
    """Per product: quantity sum, mean and sample deviation, row count, mean,
    least and greatest unit price, and the listed minimal price (0 when null);
    the price features only when the interactions carry a unit price."""
    aggs = [F.sum("quantity").alias("total_sold"), F.avg("quantity").alias("avg_quantity"),
            _std("quantity").alias("std_quantity"), F.count(F.lit(1)).alias("n_buyers")]
    if "unit_price" in inter.columns:
        aggs += [F.avg("unit_price").alias("avg_price"), F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"),
                 F.coalesce(F.max("minimal_price"), F.lit(0.0)).alias("minimal_price")]
    return inter.groupBy("product_id").agg(*aggs)


def feature_names(cf: DataFrame, pf: DataFrame) -> list[str]:
    """The regressor's feature columns present for these feature tables, in order."""
    return ([f"u_{c}" for c in CLIENT_FEATURES if c in cf.columns]
            + [f"i_{c}" for c in PRODUCT_FEATURES if c in pf.columns])


def feature_columns(cf: DataFrame, pf: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client and product features renamed to their u_/i_ feature names, as double."""
    u = cf.select("client_id", *[F.col(c).cast("double").alias(f"u_{c}")
                                 for c in CLIENT_FEATURES if c in cf.columns])
    i = pf.select("product_id", *[F.col(c).cast("double").alias(f"i_{c}")
                                  for c in PRODUCT_FEATURES if c in pf.columns])
    return u, i


def training_rows(inter: DataFrame, cf: DataFrame | None = None,
                  pf: DataFrame | None = None) -> DataFrame:
    """Each interaction with its client's and product's features; target quantity."""
    cf = cf if cf is not None else client_features(inter)
    pf = pf if pf is not None else product_features(inter)
    u, i = feature_columns(cf, pf)
    return (inter.select("line_id", "client_id", "product_id", "quantity")
            .join(u, "client_id").join(i, "product_id")
            .select("line_id", "client_id", "product_id", *feature_names(cf, pf), "quantity"))


def present(rows: DataFrame) -> list[str]:
    """The feature columns that ``rows`` carries, in feature order."""
    return [f for f in FEATURES if f in rows.columns]


def standard_stats(rows: DataFrame) -> DataFrame:
    """One row: mean and population deviation of every feature (``<f>_mean``, ``<f>_sd``)."""
    return rows.agg(*[a for f in present(rows) for a in (
        F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_sd"))])


def apply_standard(rows: DataFrame, stats: DataFrame, keep: list[str]) -> DataFrame:
    """(x - mean) / sd per feature; a zero deviation divides by 1."""
    out = rows.crossJoin(F.broadcast(stats))
    scaled = [((F.col(f) - F.col(f"{f}_mean"))
               / F.when(F.col(f"{f}_sd") != 0, F.col(f"{f}_sd")).otherwise(F.lit(1.0))).alias(f)
              for f in present(rows)]
    return out.select(*keep, *scaled)


def scaled_standard(rows: DataFrame) -> DataFrame:
    return apply_standard(rows, standard_stats(rows), ["line_id"])


def scaled_minmax(rows: DataFrame) -> DataFrame:
    """(x - min) / (max - min) per feature; a constant column becomes 0."""
    feats = present(rows)
    stats = rows.agg(*[a for f in feats for a in (
        F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max"))])
    out = rows.crossJoin(F.broadcast(stats))
    span = {f: F.col(f"{f}_max") - F.col(f"{f}_min") for f in feats}
    scaled = [F.when(span[f] != 0, (F.col(f) - F.col(f"{f}_min")) / span[f])
              .otherwise(F.lit(0.0)).alias(f) for f in feats]
    return out.select("line_id", *scaled)


def _robust(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    """(x - median) / (Q3 - Q1) with quartiles given as rows (feature, q0, q1, q2)."""
    feats = present(rows)
    wide = quartiles.agg(*[a for f in feats for a in (
        F.max(F.when(F.col("feature") == f, F.col("q0"))).alias(f"{f}_q1"),
        F.max(F.when(F.col("feature") == f, F.col("q1"))).alias(f"{f}_med"),
        F.max(F.when(F.col("feature") == f, F.col("q2"))).alias(f"{f}_q3"))])
    out = rows.crossJoin(F.broadcast(wide))
    iqr = {f: F.col(f"{f}_q3") - F.col(f"{f}_q1") for f in feats}
    scaled = [((F.col(f) - F.col(f"{f}_med")) / F.when(iqr[f] != 0, iqr[f]).otherwise(F.lit(1.0)))
              .alias(f) for f in feats]
    return out.select("line_id", *scaled)


def scaled_robust(rows: DataFrame, spark: SparkSession, cf: DataFrame | None = None,
                  pf: DataFrame | None = None) -> DataFrame:
    """Robust scaling with exact linearly interpolated quartiles.

    All lines of a client have the same client features, and those of a product the
    same product features, so each combination is counted once with its lines.  Given
    the features of ``rows``' clients and products, their line counts serve as they are.
    """
    if cf is not None and pf is not None:
        u, i = feature_columns(cf, pf)
        weighted = [u.withColumn("weight", F.col("u_n_purchases")), i.withColumn("weight", F.col("i_n_buyers"))]
    else:
        sides = [[f for f in present(rows) if f.startswith(side)] for side in ("u_", "i_")]
        weighted = [rows.groupBy(*side).agg(F.count(F.lit(1)).alias("weight")) for side in sides if side]
    cells = [unpivot(w, present(w), "weight") for w in weighted]
    return _robust(rows, weighted_quantiles(reduce(DataFrame.unionByName, cells), spark, [0.25, 0.5, 0.75]))


def approx_scaled_robust(rows: DataFrame) -> DataFrame:
    """Robust scaling with sketch quartiles (rank error at most n/10000)."""
    return _robust(rows, approx_quantiles(rows, present(rows), [0.25, 0.5, 0.75]))


def hash_split(rows: DataFrame, bands: list[tuple[str, float]], seed: int = 42,
               key: str = "line_id") -> DataFrame:
    """Assign each row to a band by a seeded hash of its key: stable under any
    partitioning, and adding rows never moves existing ones."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    label, edge, expr = None, 0.0, None
    for name, share in bands:
        edge += share
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
        label = name
    return rows.select(key, expr.otherwise(F.lit(label)).alias("split"))


def category_codes(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(value -> index) of the distinct non-null values of ``column`` in ascending
    order as stored (binary UTF-8 order, which is code-point order), and a one-row
    table with their number.  Category lists are short; numbering them is one
    small task over the distinct values."""
    cats = df.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    coded = cats.select("_value", (F.row_number().over(Window.orderBy("_value")) - 1).alias("_idx"))
    n = cats.agg(F.count(F.lit(1)).cast("int").alias("_n"))
    return coded, n


def one_hot(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace ``column`` by a one-hot vector ``<column>_vector`` (or ``out``): one
    entry per distinct value, ascending; a null value gives all zeros."""
    coded, n = category_codes(df, column)
    vec = F.transform(F.array_repeat(F.lit(0.0), F.col("_n")),
                      lambda x, i: F.when(i == F.col("_idx"), F.lit(1.0)).otherwise(x))
    joined = (df.join(broadcast_if_small(coded), df[column] == coded["_value"], "left")
              .crossJoin(F.broadcast(n)))
    keep = [c for c in df.columns if c != column]
    return joined.select(*keep, vec.alias(out or f"{column}_vector"))


def one_hot_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One-hot encode the declared columns, or every non-numeric column when none
    are declared; each original column is replaced by ``<column>_vector``."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.NumericType)]
    for column in columns:
        df = one_hot(df, column)
    return df


def category_labels(df: DataFrame, column: str) -> DataFrame:
    """The names of a one-hot vector's entries, ``column=value``, by index."""
    coded, _ = category_codes(df, column)
    return coded.select("_idx", F.concat(F.lit(f"{column}="), F.col("_value")).alias("label"))


def one_hot_category(products: DataFrame) -> DataFrame:
    """Per product a vector with one entry per distinct category (ascending by
    code point, as stored), 1.0 at its own category; a null category is all zeros."""
    rows = products.select(F.col("id").alias("product_id"), "category")
    return one_hot(rows, "category", "category_vector")


SCALERS = ("standard", "minmax", "robust")


def scale(rows: DataFrame, method: str | None, spark: SparkSession | None = None) -> DataFrame:
    """Scale the training features by ``method`` (standard, minmax, robust);
    None leaves the rows as they are."""
    if method is None:
        return rows
    if method == "standard":
        return scaled_standard(rows)
    if method == "minmax":
        return scaled_minmax(rows)
    if method == "robust":
        return scaled_robust(rows, spark or rows.sparkSession)
    raise ValueError(f"unknown scaler '{method}'; known: {list(SCALERS)}")
