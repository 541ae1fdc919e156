"""Jobs: each reads a folder of tables, composes operators and returns a DataFrame.

Every job takes ``(spark, base_dir)``. Jobs that change data write their outputs to
a fresh run folder under ``spark.checkpoint.dir`` and return the result read back.
Where a job's answer can be stated in plain SQL, the SQL sits beside it as a
constant named for what it computes; the tests run it on DuckDB and compare.
"""
