"""Named queries. Each takes a Spark session and a data directory and returns a DataFrame.

Queries that write files take an optional ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a reference ``.sql`` file
of the same name in their package, and the tests compare the two results.
"""
