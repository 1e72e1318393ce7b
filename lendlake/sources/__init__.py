"""Reading extracts (Parquet, JDBC) and writing job output."""
