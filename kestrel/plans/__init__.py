"""Jobs over the raw tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write a report or a typed table take an optional output folder; by default
they write under the session's work root (``spark.checkpoint.dir``).
"""
