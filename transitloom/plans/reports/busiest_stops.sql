FROM stop_visits
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY scheduled_stops DESC, stop_id) <= 5
ORDER BY feed_id, scheduled_stops DESC, stop_id
