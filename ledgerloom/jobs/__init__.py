"""Runnable jobs.  Each takes a SparkSession and the folder holding the input tables
(``order_detail``, ``order_changes``, ``products``, ``order_file_lines``,
``product_file_lines``, ``applications``, ``applications_target`` as Parquet), plus
keyword parameters with the defaults documented on each job, and returns a DataFrame.
Jobs that write tables create a fresh warehouse under the session's warehouse folder
unless one is passed in."""
