"""Readers and writers for input tables, CSV deliveries, lake tables and relational databases."""
