"""Readers and writers for tables, CSV, SQL databases, folders of files and a search index."""
