"""Readers and writers: input tables, stored tables, CSV files and relational databases."""
