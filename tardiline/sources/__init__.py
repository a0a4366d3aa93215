"""Readers for tables, archives, CSV files and form submissions, and writers for results."""
