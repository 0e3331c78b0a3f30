"""Batch jobs that update a landing zone or table and report the results."""
