WITH active AS (
    SELECT feed_id, route_type, run_start_secs, run_end_secs
    FROM runs
    JOIN trips_of_the_day USING (feed_id, trip_id)
    LEFT JOIN keyed_routes USING (feed_id, route_id)
    WHERE run_end_secs > run_start_secs
)
SELECT feed_id, route_type, count(*) AS n_runs, max(n) AS peak_vehicles,
       first(run_start_secs ORDER BY n DESC, run_start_secs) AS peak_secs
FROM (
    SELECT *, (
        SELECT count(*)
        FROM active AS other
        WHERE other.feed_id = own.feed_id AND other.route_type IS NOT DISTINCT FROM own.route_type
          AND other.run_start_secs <= own.run_start_secs AND own.run_start_secs < other.run_end_secs
    ) AS n
    FROM active AS own
)
GROUP BY ALL
