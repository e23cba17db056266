"""Readers and writers for raw sources, landing files and the tables that jobs maintain."""
