"""Structured Streaming jobs.

Each ``start_*`` function starts a long-running job with the given source, target and checkpoint.
Functions that take ``(spark, data_dir)`` run a job over the stored input tables until all
available data is processed, and return its output.
"""
