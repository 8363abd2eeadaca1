"""Readers and writers for input tables, JSON and CSV files, date-partitioned tables and versioned tables."""
