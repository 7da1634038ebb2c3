"""Ready-to-run jobs that read a directory of input tables.

Each job takes `(spark, data_dir)` and returns its result with amounts cast to double. Years, codes
and thresholds are keyword arguments. Jobs that write tables take a `warehouse_dir`, which defaults
to a new directory under `spark.checkpoint.dir`.

Jobs that analyse facts, companies and tax rows also accept a warehouse as `data_dir`. They then
read its stored tables instead of recomputing the joins from the inputs.

The `sql` directory contains DuckDB reference queries for the jobs with deterministic results.
"""
