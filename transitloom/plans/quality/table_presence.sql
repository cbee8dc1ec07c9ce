FROM presence
