"""Reports and jobs, each exposed as a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a read-only input directory (see `careledger.sources.tables`). Jobs write their output to scratch
directories under `spark.checkpoint.dir`; to persist results, call the job in `careledger.plans` or
`careledger.streaming` with your own output directory. `sql/` has independent DuckDB SQL for the same results.
"""
