"""Readers for landed files, and the tables and warehouses that jobs write to."""
