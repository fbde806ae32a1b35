"""Readers and writers for files with declared schemas, published tables and JDBC databases."""
