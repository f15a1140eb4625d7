"""Column expressions for message framing, Avro, naming, decimals, timestamps, JSON and text."""
