"""Whole jobs: read feeds from a folder, run operators, write and return tables.

Each public function here takes ``(spark, feed_dir)`` where ``feed_dir`` holds
the five feeds as ``<feed>.parquet``, and returns a DataFrame.
"""
