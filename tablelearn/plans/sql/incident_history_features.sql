WITH f AS (
    SELECT incident_id, arg_min(address, reported_at) AS address, min(reported_at) AS t
    FROM incidents GROUP BY incident_id
)
SELECT a.incident_id, a.address, a.t AS first_reported_at,
       count(b.t) FILTER (b.t >= a.t - INTERVAL 720 HOUR) AS prior_30_days,
       count(b.t) FILTER (b.t >= a.t - INTERVAL 8760 HOUR) AS prior_365_days,
       date_diff('microsecond', max(b.t), a.t) / 3600000000.0 AS hours_since_previous
FROM f a LEFT JOIN f b ON a.address = b.address AND b.t < a.t
GROUP BY a.incident_id, a.address, a.t
