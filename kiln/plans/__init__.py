"""Named jobs over the project's tables.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file per table (``flow_log.parquet`` and so on).  Jobs that write output
write it under the session's shared folder and return what they wrote, read back.
"""
