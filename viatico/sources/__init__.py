"""Readers for the raw landing tables, CSV sheets, JSON files and JDBC tables."""
