"""Readers and writers for catalog tables, CSV files, databases and completion signals."""
