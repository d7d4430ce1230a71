"""Predefined queries and jobs over an input directory, each a function of `(spark, data_dir)`.

Jobs that write output also take `out_dir`, where each run commits a new version. If it is omitted,
they write to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries for the tests.
"""
