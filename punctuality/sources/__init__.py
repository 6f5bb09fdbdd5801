"""Readers for stored tables and raw delivery files."""
