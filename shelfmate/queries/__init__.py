"""Standard queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries with an exact expected result have a companion constant holding the reference DuckDB SQL over the same
tables, and the tests compare the two. Queries that persist data write to a new directory under ``spark.checkpoint.dir``.
"""
