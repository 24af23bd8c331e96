"""Built-in queries: functions that take a SparkSession and a folder of input tables.

Queries that write use a scratch warehouse and never modify their inputs. Each module has a
companion module with equivalent DuckDB SQL, where expressible, that the tests use as a reference.
"""
