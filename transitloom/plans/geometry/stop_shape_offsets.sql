WITH projected AS (
    SELECT feed_id, shape_id, stop_id, shape_pt_sequence,
           6371000 * radians((point.lon - stop.lon + 540) % 360 - 180)
               * cos(radians(stop.lat)) AS x,
           6371000 * radians(point.lat - stop.lat) AS y
    FROM (
        SELECT DISTINCT feed_id, shape_id, stop_id
        FROM keyed_stop_times
        JOIN keyed_trips USING (feed_id, trip_id)
    )
    JOIN located_stops AS stop USING (feed_id, stop_id)
    JOIN shape_points AS point USING (feed_id, shape_id)
),
segments AS (
    SELECT *, lead(x, 1, x) OVER along - x AS dx, lead(y, 1, y) OVER along - y AS dy
    FROM projected
    WINDOW along AS (PARTITION BY feed_id, shape_id, stop_id ORDER BY shape_pt_sequence)
)
SELECT feed_id, shape_id, stop_id,
       min(sqrt((x + share * dx) ** 2 + (y + share * dy) ** 2)) AS offset_m,
       offset_m > 100 AS is_far
FROM (
    SELECT *, least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS share
    FROM segments
)
GROUP BY feed_id, shape_id, stop_id
