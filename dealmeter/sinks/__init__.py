"""Sinks for job output: plain Parquet folders on any Hadoop-compatible file system."""
