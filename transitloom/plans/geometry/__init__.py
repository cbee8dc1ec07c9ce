"""Geospatial jobs for stop locations and trip shapes."""
