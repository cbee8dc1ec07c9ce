-- Uses the headers to repair mislabelled columns.
WITH visits AS (
    FROM runs
    JOIN calls USING (feed_id, trip_id)
    JOIN trips_of_the_day USING (feed_id, trip_id)
)
SELECT feed_id, stop_id, from_route_id, to_route_id,
       count(*) AS n_arrivals, avg(wait_secs) AS mean_wait_secs
FROM (
    SELECT feed_id, stop_id, a.route_id AS from_route_id, d.route_id AS to_route_id,
           a.trip_id, a.run_start_secs, a.stop_sequence,
           min(d.departure_secs + d.shift - a.arrival_secs - a.shift) AS wait_secs
    FROM visits AS a
    JOIN visits AS d USING (feed_id, stop_id)
    WHERE a.place > 1 AND a.drop_off_type IS DISTINCT FROM 1
      AND d.place < d.last_place AND d.pickup_type IS DISTINCT FROM 1
      AND a.route_id != d.route_id
      AND d.departure_secs + d.shift - a.arrival_secs - a.shift BETWEEN 120 AND 900
    GROUP BY ALL
)
GROUP BY ALL
