FROM running_dates
