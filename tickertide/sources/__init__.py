"""Readers and writers for input tables, landed files, stored tables and the SQL database."""
