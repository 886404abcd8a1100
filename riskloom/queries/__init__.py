"""Predefined queries over a data directory containing the five standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
folder under the session's checkpoint directory; to set the output paths, call the jobs in
``riskloom.plans`` and ``riskloom.streaming``. Each module has a ``<module>_sql`` counterpart with DuckDB
reference implementations of its exact (non-approximate) queries, and the tests compare their results.
"""
