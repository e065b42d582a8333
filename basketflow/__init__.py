"""basketflow: purchase recommendations and workflow-graph checks as Spark jobs.

The package reads the raw order tables of a delivery business (order lines,
orders, clients, products), builds the client-by-product purchase matrix,
learns neighbour and factor recommenders and a purchase-quantity regressor,
and answers "new products", "likely repurchases" and "similar products" for
every client in one distributed job.  A second part checks stored node-graph
workflow definitions and rolls their execution status events up, in batch
and as a stream.

Layout:
  sources/    readers and writers: declared-schema tables, CSV, exports, model store
  functions/  column expressions and distributed ranking / quantile helpers
  operators/  the data work: interactions, matrix, weights, models, graphs, status
  plans/      one function per named job, taking (spark, data_dir)
  streaming/  Structured Streaming form of the status roll-up
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
