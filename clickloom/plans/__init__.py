"""Built-in jobs over the tables in ``clickloom.sources.tables``.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output also take
an ``output_dir``; see ``clickloom.sources.outputs``. A ``.sql`` file named after a job holds the
equivalent DuckDB query, and the tests compare the two results.
"""
