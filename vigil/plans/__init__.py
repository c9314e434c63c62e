"""Jobs: the checks and reports a data team runs, each a function of
``(spark, tables_dir)`` that reads the tables stored as
``<tables_dir>/<name>.parquet`` and returns a DataFrame."""
