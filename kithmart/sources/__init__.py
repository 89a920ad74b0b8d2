"""Readers and writers for landed tables, topics, object stores and relational databases."""
