"""Readers and writers for input tables, the message topic, date partitions and published releases."""
