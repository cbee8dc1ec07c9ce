"""Ingest feeds into a store: extract, clean, validate, publish and refresh."""
