"""Built-in reports and jobs that run against a warehouse directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; some also take a ``cutoff`` date. Queries
that write data use a new workspace under the shared directory. Where a result can be expressed in SQL, the
matching ``*_sql`` module holds an independent DuckDB reference query that the tests compare against.

Terms used in the query docstrings: the *archive* is the usage_log table. A user's *features* are their
total minutes, mean megabytes and summed complaint flags. *Trainable* users have finite features and a
label of 0 or 1. A *run* is one scorer on one date in the score history.
"""
