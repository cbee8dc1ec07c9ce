"""Service analytics: dates, departures, headways, vehicle requirements and fares."""
