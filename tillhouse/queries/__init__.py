"""Built-in jobs and reports. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a directory of Parquet tables (see `tillhouse.sources.datasets`). A job that writes tables returns the
data it wrote. It writes to its `store` argument, or by default to a new store under `spark.checkpoint.dir`. Queries
expressible in plain SQL have a `.sql` file of the same name next to their code, and the tests compare both results.
"""
