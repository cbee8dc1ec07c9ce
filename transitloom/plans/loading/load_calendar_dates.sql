FROM clean_calendar_dates
