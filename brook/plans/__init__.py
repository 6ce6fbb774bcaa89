"""The jobs, one module per data domain.

Each job is a ``DataFrame -> DataFrame`` function over the feeds it needs,
plus a ``*_from_tables(spark, tables_dir)`` form that reads the stored
tables from a folder and returns the result frame.
"""
