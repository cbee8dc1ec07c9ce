"""Graph analysis of the timetable: connectivity and travel times."""
