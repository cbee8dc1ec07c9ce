FROM clean_calendar
