"""Jobs: each reads the input tables of a folder, composes operators, writes
its lake table where it has one, and returns the result DataFrame.

Every job takes ``(spark, input_dir)``; the input tables are stored as
``<input_dir>/<table>.parquet``.  Outputs go under the lake root of the
session (see ``talentlake.session.lake_root``).
"""
