"""Readers and writers: raw battle batches, landed API responses, seed files,
the Parquet warehouse and JDBC."""
