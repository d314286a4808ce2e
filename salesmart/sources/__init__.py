"""Where data comes from and goes to: Parquet tables, CSV exports, JDBC, report sinks, commit logs."""
