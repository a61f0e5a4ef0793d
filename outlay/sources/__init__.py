"""Readers and writers for report folders, archives, CSV reports and Parquet tables."""
