-- Incidents per day and label of their latest report.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1)
SELECT dates::DATE AS day, CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS category, count(*) AS incidents
FROM latest WHERE dates IS NOT NULL AND (CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END) IS NOT NULL GROUP BY 1, 2
