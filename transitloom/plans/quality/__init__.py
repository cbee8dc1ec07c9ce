"""Data quality checks for raw feeds, from missing files to implausible timetables."""
