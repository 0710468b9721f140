"""Job entry points. Each takes `(spark, data_dir)` and optional settings, and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a companion `<module>_sql.py` with DuckDB reference queries
for its jobs under the default settings, and the tests compare the job results against them.
"""
