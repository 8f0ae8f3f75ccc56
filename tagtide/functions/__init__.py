"""Column expressions for text, time and JSON. All run in the JVM and support batch and streaming DataFrames."""
