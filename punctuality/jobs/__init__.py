"""Runnable jobs and queries: each takes a session and a folder of Parquet tables."""
