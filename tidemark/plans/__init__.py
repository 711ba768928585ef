"""Named jobs over a folder of input tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from ``root`` and returns its result lazily. Some jobs also take
parameters with defaults derived from the data.
"""
