"""Table sinks for Parquet folders and JDBC databases. Every write is atomic."""
