"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job writes to a new scratch folder and returns the job's output. To keep the
output, call the job in ``doorstep.jobs`` or ``doorstep.streaming`` with an output path.

The ``sql`` folder has independent DuckDB reference implementations of most queries.
"""
