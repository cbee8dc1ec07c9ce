-- The views that the SQL specifications of the jobs share. The terms are those of tables.py.

CREATE VIEW folder_feeds AS
SELECT feed_id, publisher_id, coalesce(published_at, received_at) AS snapshot_at, received_at, files
FROM feeds
WHERE archive IS NULL;

CREATE VIEW snapshots AS
SELECT publisher_id, feed_id,
       row_number() OVER in_time AS snapshot_no,
       lag(feed_id) OVER in_time AS previous_feed_id,
       lead(feed_id) OVER in_time AS next_feed_id
FROM folder_feeds
WINDOW in_time AS (PARTITION BY publisher_id ORDER BY snapshot_at, feed_id);

CREATE VIEW headers AS
SELECT feed_id, table_name, file.header
FROM (
    SELECT feed_id, unnest(files) AS file, generate_subscripts(files, 1) AS place FROM folder_feeds
)
JOIN input_tables ON file.name = table_name || '.txt'
QUALIFY place = max(place) OVER (PARTITION BY feed_id, table_name) AND len(file.header) > 0;

CREATE VIEW mislabelled_feeds AS
SELECT feed_id
FROM headers
WHERE table_name = 'stop_times'
  AND list_contains(header, 'drop_off_time') AND NOT list_contains(header, 'drop_off_type');

CREATE VIEW repaired_stop_times AS
SELECT * REPLACE (
    if(feed_id IN (FROM mislabelled_feeds), drop_off_time, drop_off_type) AS drop_off_type
)
FROM raw_stop_times;

-- Checks

CREATE VIEW table_sizes AS
SELECT feed_id, table_name, required, coalesce(n, 0) AS row_count
FROM folder_feeds
JOIN input_tables ON true
LEFT JOIN (SELECT *, count(*) AS n FROM table_rows GROUP BY ALL) USING (feed_id, table_name);

CREATE VIEW all_table_sizes AS
SELECT feed_id, table_name, row_count FROM table_sizes
UNION ALL SELECT feed_id, 'route_type', 10 FROM folder_feeds
UNION ALL SELECT feed_id, 'exception_type', 2 FROM folder_feeds;

CREATE VIEW presence AS
SELECT feed_id, table_name, required,
       CASE WHEN header IS NULL AND required THEN 'missing_table'
            WHEN header IS NULL THEN 'absent'
            WHEN table_name = 'stop_times'
                 AND NOT list_has_all(header, ['arrival_time', 'departure_time'])
                 THEN 'missing_header'
            WHEN table_name = 'frequencies' AND row_count > 0
                 AND NOT list_has_all(header, ['start_time', 'end_time'])
                 THEN 'missing_header'
            WHEN row_count = 0 THEN 'empty'
            ELSE 'loaded'
       END AS status,
       row_count
FROM table_sizes
LEFT JOIN headers USING (feed_id, table_name);

CREATE VIEW null_violations AS
SELECT feed_id, table_name, 'not_null' AS rule, column_name AS column_names, count(*) AS n_rows
FROM cells
WHERE mandatory AND cleaned_value IS NULL
GROUP BY ALL;

CREATE VIEW domain_violations AS
SELECT feed_id, table_name, 'domain' AS rule, column_name AS column_names,
       cleaned_value AS bad_value, count(*) AS n_rows
FROM (FROM cells_calendar UNION ALL FROM cells_trips)
WHERE kind = 'integer' AND cleaned_value NOT IN ('0', '1')
GROUP BY ALL;

CREATE VIEW raw_value_violations AS
SELECT feed_id, table_name, if(kind = 'clock', 'clock', 'integral') AS rule,
       column_name AS column_names, raw_value AS bad_value, count(*) AS n_rows
FROM cells
WHERE cleaned_value IS NULL AND (kind = 'clock' AND NOT is_token OR kind = 'integer' AND is_number)
GROUP BY ALL;

CREATE VIEW key_violations AS
SELECT feed_id, table_name, 'primary_key' AS rule, column_names,
       key[1] AS bad_value, key[2] AS second_value, count(*) AS n_rows
FROM (
    SELECT feed_id, 'agency', 'agency_id', [agency_id] FROM clean_agency
    UNION ALL SELECT feed_id, 'routes', 'route_id', [route_id] FROM clean_routes
    UNION ALL SELECT feed_id, 'stops', 'stop_id', [stop_id] FROM clean_stops
    UNION ALL SELECT feed_id, 'calendar', 'service_id', [service_id] FROM clean_calendar
    UNION ALL SELECT feed_id, 'trips', 'trip_id', [trip_id] FROM clean_trips
    UNION ALL SELECT feed_id, 'fare_attributes', 'fare_id', [fare_id] FROM clean_fare_attributes
    UNION ALL SELECT feed_id, 'shapes', 'shape_id,shape_pt_sequence',
                     [shape_id, shape_pt_sequence::VARCHAR] FROM clean_shapes
    UNION ALL SELECT feed_id, 'calendar_dates', 'service_id,date',
                     [service_id, date] FROM clean_calendar_dates
    UNION ALL SELECT feed_id, 'stop_times', 'trip_id,stop_sequence',
                     [trip_id, stop_sequence::VARCHAR] FROM clean_stop_times
    UNION ALL SELECT feed_id, 'frequencies', 'trip_id,start_time',
                     [trip_id, start_time] FROM clean_frequencies
    UNION ALL SELECT feed_id, 'fare_rules', 'fare_id,route_id',
                     [fare_id, route_id] FROM clean_fare_rules
) AS all_keys(feed_id, table_name, column_names, key)
WHERE list_count(key) = len(key)
GROUP BY ALL
HAVING count(*) > 1;

CREATE VIEW orphan_violations AS
SELECT feed_id, table_name, 'foreign_key' AS rule, column_name AS column_names,
       cleaned_value AS bad_value, count(*) AS n_rows
FROM cells AS child
JOIN (
    VALUES ('routes', 'agency_id', 'agency'), ('routes', 'route_type', 'route_type'),
           ('calendar_dates', 'service_id', 'calendar'),
           ('calendar_dates', 'exception_type', 'exception_type'),
           ('trips', 'route_id', 'routes'), ('trips', 'service_id', 'calendar'),
           ('stop_times', 'trip_id', 'trips'), ('stop_times', 'stop_id', 'stops'),
           ('frequencies', 'trip_id', 'trips'),
           ('fare_rules', 'fare_id', 'fare_attributes'), ('fare_rules', 'route_id', 'routes')
) AS foreign_keys(table_name, column_name, parent_name) USING (table_name, column_name)
WHERE cleaned_value IS NOT NULL AND CASE parent_name
    WHEN 'route_type' THEN cleaned_value NOT IN (SELECT code::VARCHAR FROM route_type_lookup)
    WHEN 'exception_type' THEN cleaned_value NOT IN ('1', '2')
    ELSE NOT EXISTS (
        FROM cells AS parent
        WHERE parent.feed_id = child.feed_id AND parent.table_name = parent_name
          AND parent.column_name = child.column_name AND parent.cleaned_value = child.cleaned_value
    )
END
GROUP BY ALL;

CREATE VIEW verdicts AS
SELECT feed_id, count(n) = 0 AS accepted,
       coalesce(sum(n), 0)::BIGINT AS n_violations,
       coalesce(sum(n) FILTER (kind = 'null'), 0)::BIGINT AS n_not_null,
       coalesce(sum(n) FILTER (kind = 'key'), 0)::BIGINT AS n_primary_key,
       coalesce(sum(n) FILTER (kind = 'domain'), 0)::BIGINT AS n_domain,
       coalesce(sum(n) FILTER (kind = 'orphan'), 0)::BIGINT AS n_foreign_key,
       coalesce(sum(n) FILTER (kind = 'raw'), 0)::BIGINT AS n_raw_value,
       coalesce(sum(n) FILTER (kind = 'missing'), 0)::BIGINT AS n_missing_input
FROM folder_feeds
LEFT JOIN (
    SELECT feed_id, 'null' AS kind, n_rows AS n FROM null_violations
    UNION ALL SELECT feed_id, 'key', n_rows FROM key_violations
    UNION ALL SELECT feed_id, 'domain', n_rows FROM domain_violations
    UNION ALL SELECT feed_id, 'orphan', n_rows FROM orphan_violations
    UNION ALL SELECT feed_id, 'raw', n_rows FROM raw_value_violations
    UNION ALL SELECT feed_id, 'missing', 1 FROM presence WHERE status LIKE 'missing%'
) USING (feed_id)
GROUP BY feed_id;

-- Routes

CREATE VIEW trips_of_named_routes AS
SELECT DISTINCT feed_id, route_id, route_long_name, trip_id
FROM clean_routes
JOIN clean_trips USING (feed_id, route_id);

CREATE VIEW trips_of_route_ids AS
SELECT DISTINCT feed_id, route_id, trip_id
FROM clean_trips
WHERE route_id IS NOT NULL AND trip_id IS NOT NULL;

CREATE VIEW route_trip_counts AS
SELECT feed_id, route_id, route_long_name, description AS route_type,
       count(DISTINCT trip_id) AS num_trips
FROM clean_routes AS routes
JOIN route_type_lookup ON code = routes.route_type
LEFT JOIN clean_trips USING (feed_id, route_id)
GROUP BY ALL;

CREATE VIEW route_spans AS
SELECT feed_id, route_id, route_long_name,
       min(departure_time) AS first_departure, max(arrival_time) AS last_arrival
FROM trips_of_named_routes
JOIN clean_stop_times USING (feed_id, trip_id)
GROUP BY ALL;

CREATE VIEW stop_visits AS
SELECT feed_id, stop_id, stop_name, count(*) AS scheduled_stops
FROM (SELECT feed_id, stop_id, min(stop_name) AS stop_name FROM clean_stops GROUP BY ALL)
JOIN clean_stop_times USING (feed_id, stop_id)
GROUP BY ALL;

-- Calls, hops and runs

CREATE VIEW clocks AS
SELECT clock,
       3600 * split_part(clock, ':', 1)::BIGINT + 60 * split_part(clock, ':', 2)::BIGINT
           + split_part(clock, ':', 3)::BIGINT AS secs
FROM (
    SELECT unnest([arrival_time, departure_time]) AS clock FROM clean_stop_times
    UNION SELECT unnest([start_time, end_time]) FROM clean_frequencies
)
WHERE regexp_full_match(clock, '[0-9]{2,3}:[0-5][0-9]:[0-5][0-9]');

CREATE VIEW calls AS
SELECT keyed.*,
       arrives.secs AS own_arrival_secs, departs.secs AS own_departure_secs,
       coalesce(arrives.secs, departs.secs) AS arrival_secs,
       coalesce(departs.secs, arrives.secs) AS departure_secs,
       row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence) AS place,
       count(*) OVER (PARTITION BY feed_id, trip_id) AS last_place
FROM keyed_stop_times AS keyed
LEFT JOIN clocks AS arrives ON arrives.clock = arrival_time
LEFT JOIN clocks AS departs ON departs.clock = departure_time
WHERE stop_id IS NOT NULL;

CREATE VIEW hops AS
SELECT feed_id, trip_id, stop_sequence, departure_secs, stop_id AS from_stop_id,
       lead(stop_id) OVER along AS to_stop_id,
       lead(arrival_secs) OVER along - departure_secs AS run_secs
FROM calls
WHERE departure_secs IS NOT NULL
WINDOW along AS (PARTITION BY feed_id, trip_id ORDER BY place)
QUALIFY to_stop_id IS NOT NULL;

CREATE VIEW stop_links AS
SELECT earlier.feed_id, earlier.stop_id AS from_stop_id, later.stop_id AS to_stop_id,
       count(*) AS weight
FROM calls AS earlier
JOIN calls AS later USING (feed_id, trip_id)
WHERE later.place = earlier.place + 1
GROUP BY ALL;

CREATE VIEW hubs AS
SELECT feed_id, first(stop_id ORDER BY n DESC, stop_id) AS origin_stop_id
FROM (SELECT feed_id, stop_id, count(*) AS n FROM calls GROUP BY ALL)
GROUP BY ALL;

CREATE VIEW trip_spans AS
SELECT feed_id, trip_id, count(*) AS n_calls, count(departure_secs) AS n_timed,
       first(stop_id ORDER BY place) AS first_stop_id,
       last(stop_id ORDER BY place) AS last_stop_id,
       first(departure_secs ORDER BY place) FILTER (departure_secs IS NOT NULL) AS start_secs,
       last(arrival_secs ORDER BY place) FILTER (departure_secs IS NOT NULL) AS end_secs
FROM calls
GROUP BY ALL;

CREATE VIEW periods AS
SELECT feed_id, trip_id, opens.secs AS start_secs, closes.secs AS end_secs, headway_secs
FROM keyed_frequencies
JOIN clocks AS opens ON opens.clock = start_time
JOIN clocks AS closes ON closes.clock = end_time
WHERE headway_secs > 0 AND closes.secs > opens.secs;

CREATE VIEW headway_starts AS
SELECT DISTINCT feed_id, trip_id, unnest(range(start_secs, end_secs, headway_secs)) AS sets_off
FROM periods;

CREATE VIEW runs AS
SELECT feed_id, trip_id, sets_off IS NOT NULL AS by_headway,
       coalesce(sets_off, start_secs) AS run_start_secs,
       run_start_secs - start_secs AS shift, end_secs + shift AS run_end_secs
FROM trip_spans
LEFT JOIN headway_starts USING (feed_id, trip_id)
WHERE n_timed > 0;

-- Dates

CREATE VIEW valid_dates AS
SELECT digits, try_strptime(digits, '%Y%m%d')::DATE AS day
FROM (
    SELECT unnest([start_date, end_date]) AS digits FROM clean_calendar
    UNION SELECT date FROM clean_calendar_dates
)
WHERE regexp_full_match(digits, '[0-9]{8}') AND day >= DATE '0001-01-01';

CREATE VIEW pattern_dates AS
SELECT feed_id, service_id, service_date
FROM (
    SELECT *, opens.day + unnest(range(closes.day - opens.day + 1))::INTEGER AS service_date
    FROM keyed_calendar
    JOIN valid_dates AS opens ON opens.digits = start_date
    JOIN valid_dates AS closes ON closes.digits = end_date
)
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1;

CREATE VIEW exception_dates AS
SELECT feed_id, service_id, day AS service_date, exception_type
FROM keyed_calendar_dates
JOIN valid_dates ON digits = date;

CREATE VIEW running_dates AS
SELECT *, false AS is_added FROM (
    FROM pattern_dates
    EXCEPT SELECT * EXCLUDE (exception_type) FROM exception_dates WHERE exception_type = 2
)
UNION ALL
SELECT *, true FROM (
    SELECT * EXCLUDE (exception_type) FROM exception_dates WHERE exception_type = 1
    EXCEPT FROM pattern_dates
);

CREATE VIEW trips_of_the_day AS
FROM keyed_trips
JOIN running_dates USING (feed_id, service_id)
WHERE service_date = DATE '2025-06-11';

-- Places. A spot is a point in space on the unit sphere, so that the great-circle distance between
-- two is 12742000 * asin(list_distance(one, other) / 2) metres.

CREATE VIEW located_stops AS
SELECT feed_id, stop_id, stop_lat AS lat, stop_lon AS lon,
       [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
        sin(radians(lat))] AS spot
FROM keyed_stops
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0);

CREATE VIEW shape_points AS
SELECT feed_id, shape_id, shape_pt_sequence, shape_pt_lat AS lat, shape_pt_lon AS lon,
       [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
        sin(radians(lat))] AS spot
FROM keyed_shapes
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0);

CREATE VIEW measured_shapes AS
SELECT feed_id, shape_id, count(*) AS n_points, sum(step_m) AS length_m,
       max(step_m) AS longest_step_m
FROM (
    SELECT *, 12742000 * asin(least(1, list_distance(spot, lag(spot, 1, spot) OVER along) / 2))
               AS step_m
    FROM shape_points
    WINDOW along AS (PARTITION BY feed_id, shape_id ORDER BY shape_pt_sequence)
)
GROUP BY ALL;

CREATE VIEW current_stops AS
FROM located_stops
JOIN snapshots USING (feed_id)
WHERE next_feed_id IS NULL;

CREATE VIEW stop_distances AS
SELECT a.feed_id AS feed_id_a, a.stop_id AS stop_id_a, b.feed_id AS feed_id_b,
       b.stop_id AS stop_id_b,
       12742000 * asin(least(1, list_distance(a.spot, b.spot) / 2)) AS distance_m
FROM current_stops AS a
JOIN current_stops AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01;
