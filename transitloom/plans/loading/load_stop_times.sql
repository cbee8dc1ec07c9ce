-- Uses the headers to repair mislabelled columns.
FROM clean_stop_times
