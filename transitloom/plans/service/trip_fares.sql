SELECT feed_id, trip_id, currency_type, first(fare_id ORDER BY price, fare_id) AS fare_id,
       min(price) AS price
FROM (
    SELECT feed_id, trip_id, route_id AS ridden_route_id, list(zone_id ORDER BY place) AS zones
    FROM calls
    JOIN keyed_trips USING (feed_id, trip_id)
    LEFT JOIN keyed_stops USING (feed_id, stop_id)
    GROUP BY ALL
)
JOIN keyed_fare_attributes USING (feed_id)
LEFT JOIN clean_fare_rules USING (feed_id, fare_id)
WHERE len(zones) >= 2 AND price >= 0
  AND (route_id IS NULL OR route_id = ridden_route_id)
  AND (origin_id IS NULL OR origin_id = zones[1])
  AND (destination_id IS NULL OR destination_id = zones[-1])
  AND (contains_id IS NULL OR list_contains(zones, contains_id))
GROUP BY ALL
