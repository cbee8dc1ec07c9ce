WITH offers AS (
    SELECT DISTINCT route.feed_id, route.route_id, fare.fare_id, currency_type, price
    FROM keyed_routes AS route
    JOIN keyed_fare_attributes AS fare USING (feed_id)
    LEFT JOIN clean_fare_rules AS rule
        ON rule.feed_id = fare.feed_id AND rule.fare_id = fare.fare_id
    WHERE price >= 0 AND (rule.fare_id IS NULL OR rule.route_id = route.route_id)
)
SELECT feed_id, route_id, currency_type, count(fare_id) AS n_fares, min(price) AS min_price,
       max(price) AS max_price, first(fare_id ORDER BY price, fare_id) AS cheapest_fare_id
FROM keyed_routes
LEFT JOIN offers USING (feed_id, route_id)
GROUP BY ALL
