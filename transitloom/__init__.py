"""Load, validate, publish and analyse GTFS public transport timetables with Apache Spark."""

__version__ = "0.1.0"
