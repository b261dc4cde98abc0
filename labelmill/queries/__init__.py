"""Predefined queries over a folder of tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries never modify the input folder. All writes, including working copies of the tables they
update, go to a new scratch folder under ``spark.checkpoint.dir``. To choose the output locations or to
update tables in place, call the jobs in ``labelmill.plans`` and ``labelmill.streaming`` instead.

The ``*_sql`` modules reimplement the queries in DuckDB SQL, as an independent reference for the tests.
"""
