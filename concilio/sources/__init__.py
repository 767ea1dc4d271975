"""Readers and writers for input tables, warehouses, incoming files and persisted results."""
