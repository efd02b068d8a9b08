"""Readers for landing tables and for JSON and CSV files."""
