"""Batch conversion between Avro payloads and Arrow arrays.

Spark's ``from_avro`` needs an extra package, takes one writer schema per call and accepts
trailing bytes. CDC topics mix schema versions and corrupt messages must be detected, so the
UDFs in ``tailrace.functions.avro`` use these helpers on the executors.
"""
