"""Warehouse table definitions, safe write operations and maintenance."""
