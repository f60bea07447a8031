"""Data sources and storage: input tables, export files, output tables and scratch directories."""
