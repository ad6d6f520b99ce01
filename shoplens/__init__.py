"""shoplens: retail reporting, data-quality rules, validated changes and CSV
profiling/cleaning for a shop database, written as Spark DataFrame jobs.

Subpackages
-----------
sources    reading and writing the shop tables, the listing CSV, table layouts
functions  reusable column expressions (missing tokens, text keys, price tiers)
operators  DataFrame -> DataFrame building blocks (filters, joins, rules, ...)
plans      the named jobs, each a function of (spark, data_dir)
streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
