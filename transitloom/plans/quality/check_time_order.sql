SELECT * FROM (
    SELECT feed_id, trip_id, stop_sequence,
           unnest([
               CASE WHEN arrival_time IS NOT NULL AND own_arrival_secs IS NULL
                      OR departure_time IS NOT NULL AND own_departure_secs IS NULL
                    THEN 'malformed_clock' END,
               CASE WHEN own_departure_secs < own_arrival_secs THEN 'departs_before_arrival' END,
               CASE WHEN arrival_secs < left_before THEN 'goes_backwards' END,
               CASE WHEN arrival_secs IS NULL AND place IN (1, last_place) THEN 'untimed_end' END
           ]) AS problem,
           stop_id
    FROM (
        SELECT *, lag(departure_secs) OVER (
                      PARTITION BY feed_id, trip_id, departure_secs IS NULL ORDER BY place
                  ) AS left_before
        FROM calls
    )
)
WHERE problem IS NOT NULL
