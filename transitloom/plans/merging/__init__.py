"""Merge the current feeds of each region into one valid feed."""
