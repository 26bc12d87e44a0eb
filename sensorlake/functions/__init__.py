"""Column functions: built-in Spark expressions, usable in batch and streaming."""
