FROM clean_fare_rules
