"""Shared storage for published tables, intermediate results and their metadata files."""
