WITH timed AS (FROM calls WHERE departure_secs IS NOT NULL)
SELECT feed_id, trip_id, stop_sequence, stop_id, coalesce(arrival_secs, filled) AS arrival_secs,
       coalesce(departure_secs, filled) AS departure_secs, filled IS NOT NULL AS is_interpolated
FROM (
    SELECT own.*,
           CASE WHEN own.departure_secs IS NULL AND later.arrival_secs >= earlier.departure_secs
                THEN earlier.departure_secs + (own.place - earlier.place)
                     * (later.arrival_secs - earlier.departure_secs)
                     // (later.place - earlier.place)
           END AS filled
    FROM calls AS own
    ASOF LEFT JOIN timed AS earlier
        ON earlier.feed_id = own.feed_id AND earlier.trip_id = own.trip_id
        AND own.place > earlier.place
    ASOF LEFT JOIN timed AS later
        ON later.feed_id = own.feed_id AND later.trip_id = own.trip_id AND own.place < later.place
)
