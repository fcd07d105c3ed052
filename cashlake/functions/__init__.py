"""Column expressions: parsing, text folding, path parsing. All run inside the JVM."""
