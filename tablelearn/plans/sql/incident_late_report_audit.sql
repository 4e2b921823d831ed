-- Reporting delay per month and district over distinct dated reports.
WITH d AS (SELECT DISTINCT * FROM incidents),
f AS (SELECT incident_id, min(reported_at) AS first_report FROM incidents GROUP BY incident_id),
r AS (SELECT date_trunc('month', d.dates)::DATE AS month, d.pddistrict,
             date_diff('microsecond', d.dates, d.reported_at) / 3.6e9 AS delay,
             d.reported_at > f.first_report AS revised
      FROM d JOIN f USING (incident_id) WHERE d.dates IS NOT NULL)
SELECT month, pddistrict, count(*) AS reports,
       count(*) FILTER (WHERE delay > 48) AS late_reports,
       max(delay) AS max_delay_hours,
       count(*) FILTER (WHERE revised) AS revised
FROM r GROUP BY month, pddistrict
