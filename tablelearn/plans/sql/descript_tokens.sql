-- Word tokens of each incident's latest description.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1)
SELECT incident_id, regexp_extract_all(lower(coalesce(descript, '')), '[A-Za-z0-9_]+') AS tokens FROM latest
