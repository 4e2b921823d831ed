-- Exact distinct filtered terms of latest descriptions per district and overall.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
t AS (SELECT pddistrict, unnest(CASE WHEN len(f) = 0 THEN [NULL] ELSE f END) AS term FROM (SELECT pddistrict, list_filter(regexp_extract_all(lower(coalesce(descript, '')), '[A-Za-z0-9_]+'), lambda w: lower(w) NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')) AS f FROM latest))
SELECT pddistrict, count(DISTINCT term) AS distinct_terms FROM t WHERE pddistrict IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, count(DISTINCT term) FROM t
