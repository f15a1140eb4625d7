"""Batch jobs and reports. Built-in jobs take ``(spark, data_dir)`` and return a DataFrame."""
