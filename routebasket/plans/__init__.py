"""Job entry points. Each takes a Spark session and a source of input tables, and returns a DataFrame.

The source is a folder of Parquet tables or an ``Inputs``. Jobs that depend on the run date, scope or rules
also take ``settings``. Jobs that write data take an ``output`` folder and overwrite only their own named
subfolders in it. If ``output`` is omitted, they write to a new folder under ``spark.checkpoint.dir``.
"""
