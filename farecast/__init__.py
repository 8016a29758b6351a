"""farecast: revenue analytics and forecasting for an airline star schema, on Spark.

The package lands warehouse tables and feeds, builds the wide revenue table, keeps
versioned copies of it current, prepares model features, and trains, backtests and
scores regression and many-series forecast models. Every job is a DataFrame,
Structured Streaming or MLlib program; NumPy runs only inside tasks, per series or
per partition, where Spark hands it Arrow batches.

Layout:

- ``sources``   declared schemas, table readers, landed API payloads, file formats
- ``functions`` column expressions: text parsing, calendar shifts, holidays, keys
- ``operators`` DataFrame -> DataFrame building blocks (joins, dedup, series, features,
                change tables, file layout, forecasting and network code)
- ``streaming`` Structured Streaming jobs over posts, fact files and update batches
- ``plans``     the named jobs, each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
