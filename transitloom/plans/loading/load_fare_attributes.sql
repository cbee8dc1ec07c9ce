FROM clean_fare_attributes
