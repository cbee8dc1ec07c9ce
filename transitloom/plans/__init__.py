"""The jobs, grouped by subject.

Each takes a session and a source, and returns a DataFrame. A source is a landing folder, a store
that a load has published, or feeds already at hand. Jobs that write take an ``output`` folder.
"""
