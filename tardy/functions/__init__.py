"""Column expressions: pure Spark SQL built-ins, usable in batch and streaming."""
