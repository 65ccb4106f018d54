"""Built-in queries over a data directory containing one ``<table>.parquet`` per input table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a whole job write
its outputs to a scratch directory. A ``<QUERY>_SQL`` constant next to a query defines the equivalent
DuckDB SQL, which the tests use to verify the query's result.
"""
