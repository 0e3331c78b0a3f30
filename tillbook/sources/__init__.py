"""Readers and writers for workbooks, CSV files and partitioned tables."""
