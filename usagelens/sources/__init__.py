"""Readers and writers: stored tables, logs under any spelling or backend, CSV, Parquet and JDBC."""
