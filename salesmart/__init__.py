"""Retail sales analytics on Spark: loading, profiling, star schema, reports and streams."""
