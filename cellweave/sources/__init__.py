"""Readers and writers for input tables, intermediate stores and result files."""
