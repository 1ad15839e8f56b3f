"""End-to-end jobs over a data folder of stored Parquet tables.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that write (CSV folders, models, stream outputs) put their files in a fresh
folder under the session's shared checkpoint folder unless told otherwise.
"""
