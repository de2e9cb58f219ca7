"""Named queries over a directory of stored tables. Each takes ``(spark, data_dir)``.

Queries write only to scratch space. The ``*_sql`` modules contain equivalent DuckDB SQL, which
the tests use as the reference for expected results.
"""
