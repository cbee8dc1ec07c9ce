"""Change tracking across a publisher's timetable snapshots."""
