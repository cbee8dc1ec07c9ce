FROM stop_visits
ORDER BY feed_id, scheduled_stops DESC, stop_id
