"""Readers and writers at the edges of the plans: Parquet, CSV snapshots, JDBC and streams."""
