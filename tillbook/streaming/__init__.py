"""Structured Streaming jobs that incrementally update tables as files and invoice lines arrive."""
