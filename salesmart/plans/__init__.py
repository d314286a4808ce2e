"""Named jobs over a folder of tables, and the multi-step jobs that write."""
