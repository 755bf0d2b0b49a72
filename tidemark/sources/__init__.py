"""Readers and writers for landed tables and the stores the jobs keep."""
