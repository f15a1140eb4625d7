"""Test helpers: synthetic tables, a simple Avro codec and brute-force reference implementations."""
