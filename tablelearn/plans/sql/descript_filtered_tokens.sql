-- Tokens of each latest description without the job's stop words.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1)
SELECT incident_id, list_filter(regexp_extract_all(lower(coalesce(descript, '')), '[A-Za-z0-9_]+'), lambda w: lower(w) NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')) AS filtered FROM latest
