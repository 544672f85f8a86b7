"""Batch jobs for the player warehouse.

Each module implements one area's logic as functions over DataFrames or a warehouse, along with the
entry points that run it on stored tables. Entry points take ``(spark, data_dir)``, where ``data_dir``
is a directory of Parquet input tables or a warehouse root. Entry points that write also take ``root``,
the target warehouse. If it is omitted, the job uses a temporary warehouse that lasts for the lifetime
of the Spark application.
"""
