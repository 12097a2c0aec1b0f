"""Sources and sinks: the landing listing, Parquet files, JDBC tables and file moves."""
