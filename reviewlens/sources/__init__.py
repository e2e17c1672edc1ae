"""Readers and writers: declared table schemas, HTML extraction, CSV and JDBC exchange."""
