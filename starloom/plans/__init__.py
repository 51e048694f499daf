"""Jobs and reports over a folder of input tables.

Each public job takes ``(spark, tables_dir)``: the folder holding the input
tables as ``<name>.parquet``. Jobs that write create a new warehouse under the
session's shared checkpoint folder, adopt the stored tables of ``tables_dir``
as its starting state, and return what they read back from it.
"""
