SELECT feed_id, trip_id, run_start_secs, stop_sequence, stop_id,
       arrival_secs + shift AS arrival_secs, departure_secs + shift AS departure_secs
FROM runs
JOIN calls USING (feed_id, trip_id)
WHERE by_headway
