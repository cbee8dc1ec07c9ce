-- Uses the headers to repair mislabelled columns.
SELECT feed_id, agency_id, agency_name, count(DISTINCT route_no) AS n_routes,
       count(DISTINCT trip_id) AS n_trips, count(stop_sequence) AS n_stop_times
FROM clean_agency
JOIN verdicts USING (feed_id)
LEFT JOIN (SELECT *, row_number() OVER () AS route_no FROM clean_routes) USING (feed_id, agency_id)
LEFT JOIN clean_trips USING (feed_id, route_id)
LEFT JOIN clean_stop_times USING (feed_id, trip_id)
WHERE accepted AND agency_id IS NOT NULL
GROUP BY ALL
