"""Column expressions: each function takes and returns Spark columns and runs in the JVM."""
