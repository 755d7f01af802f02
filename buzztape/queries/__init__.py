"""Predefined jobs and reports. Each takes a Spark session and a data folder and returns a DataFrame.

The data folder is read-only. Any writes go to a new warehouse under the session's ``spark.checkpoint.dir``.
To persist results, call ``plans``, ``streaming`` or ``learning`` with your own warehouse.
"""
