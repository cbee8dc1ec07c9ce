"""Timetable domain model: stop calls, hops, trip runs, service dates, fares and lines."""
