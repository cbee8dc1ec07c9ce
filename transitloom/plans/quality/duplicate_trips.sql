SELECT feed_id, trip_id, min(trip_id) OVER alike AS kept_trip_id, count(*) OVER alike AS group_size
FROM (
    SELECT feed_id, trip_id,
           list([stop_id, arrival_time, departure_time] ORDER BY place) AS schedule
    FROM calls
    GROUP BY ALL
    HAVING count(departure_secs) >= 2
)
JOIN keyed_trips USING (feed_id, trip_id)
ANTI JOIN periods USING (feed_id, trip_id)
WINDOW alike AS (PARTITION BY feed_id, route_id, service_id, schedule)
QUALIFY group_size > 1
