"""Machine learning models trained on the timetables of all publishers."""
