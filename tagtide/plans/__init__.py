"""Named queries over a :class:`~tagtide.sources.dataset.Dataset`: each is a function of ``(spark, data_dir)``.

Queries that run a job pass it new paths in the shared directory and return the job's output.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use
to compute the expected results.
"""
