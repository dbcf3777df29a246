"""Readers for Parquet datasets, zipped schedules and realtime snapshots."""
