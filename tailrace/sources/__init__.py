"""Readers for stored tables, message logs, bronze files and the schema registry."""
