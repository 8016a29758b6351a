"""Named jobs. Each is a function of ``(spark, tables_dir)`` over the landed tables.

``tables_dir`` holds one Parquet folder per source table (``fact_revenue.parquet``,
``dim_location.parquet``, ...). Jobs that must write do so into fresh folders under
the session's shared storage root (see ``farecast.session``) and return the rows
read back from what they wrote.
"""
