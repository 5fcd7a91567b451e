"""Jobs over a folder of listing tables.

Each job takes a SparkSession and the folder holding the tables
(``listing_raw.parquet``, ``feed_file.parquet``, ...) and returns a DataFrame.
Jobs that publish data also write it, under the session's shared checkpoint
folder unless a target is given.  Reference SQL beside a job states its result
over the same tables for DuckDB, and the tests compare the two.
"""
