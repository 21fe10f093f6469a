"""Order storage: partitioned Parquet lakes, and the jobs that load, update and inspect them."""
