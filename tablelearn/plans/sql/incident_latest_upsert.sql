-- Latest report of every incident with the number of distinct report times.
SELECT l.*, p.report_count
FROM (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1) l
JOIN (SELECT incident_id, count(DISTINCT reported_at) AS report_count FROM incidents GROUP BY incident_id) p
USING (incident_id)
