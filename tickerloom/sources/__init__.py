"""Readers and writers for source tables, stored tables, CSV files and relational databases."""
