-- Uses the headers to repair mislabelled columns.
SELECT * EXCLUDE (drop_off_time, timepoint) FROM text_stop_times
