SELECT feed_id, min(service_date) AS first_date, max(service_date) AS last_date,
       count(*) AS n_service_days, coalesce(max(gap), 0) AS longest_gap_days,
       first(service_date ORDER BY n DESC, service_date) AS busiest_date, max(n) AS busiest_trips
FROM (
    SELECT feed_id, service_date, count(*) AS n,
           lead(service_date) OVER (PARTITION BY feed_id ORDER BY service_date) - service_date - 1
               AS gap
    FROM keyed_trips
    JOIN running_dates USING (feed_id, service_id)
    GROUP BY feed_id, service_date
)
GROUP BY ALL
