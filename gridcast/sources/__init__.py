"""Readers and writers: input tables, CSV files, JDBC tables and the table store."""
