"""Predefined queries over a directory of citation tables.

Each is a function ``(spark, data_dir) -> DataFrame``; `knotwork.sources.tables` lists the tables.
Where a result can be expressed in plain SQL, a constant next to the function holds an unoptimized
DuckDB reference query. The tests compare the two results.
"""
