"""shoplake: retail analytics for a web shop, built on Spark DataFrames.

The package turns a shop's raw exports (purchase history, catalog, orders,
checkout requests, cart commands and load-test samples) into sales marts,
catalog pages, an incremental order lake, audits and live cart state.

Layout:
  sources/    readers and writers of tables, marts, the lake and checkpoints
  functions/  reusable column expressions (calendar, cleaning, money, JSON, carts)
  operators/  DataFrame -> DataFrame transformations, one module per domain
  plans/      runnable jobs and reports taking (spark, data_dir)
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
