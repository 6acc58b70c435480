"""Batch jobs: each reads the input tables in ``data_dir`` and returns its result.

Jobs that write tables take an ``output_dir``. Reuse it to overwrite, extend or resume those
tables; if omitted, the job writes to a new directory under ``spark.checkpoint.dir``.

``sql/`` holds a DuckDB SQL reference implementation of each result, which the tests compare against.
"""
