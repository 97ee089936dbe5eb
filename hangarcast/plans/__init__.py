"""Predefined queries. Each takes a SparkSession and a fleet data directory and returns a DataFrame.

Queries that run a job write its output to a temporary directory that exists for the lifetime of the
application. To persist the output, call the job in ``hangarcast.jobs`` with an output path.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, written for clarity rather
than performance. The tests validate query results against this reference SQL.
"""
