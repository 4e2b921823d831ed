-- Rows at each preparation stage and the largest share of one address.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
per AS (SELECT incident_id, count(DISTINCT reported_at) AS reports FROM incidents GROUP BY incident_id),
addr AS (SELECT max(n) AS top FROM (SELECT address, count(*) AS n FROM incidents GROUP BY address))
SELECT (SELECT count(*) FROM incidents) AS stored_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS distinct_rows,
       (SELECT count(*) FROM per) AS incidents,
       (SELECT count(*) FROM per WHERE reports > 1) AS revised_incidents,
       (SELECT count(*) FROM latest WHERE (CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END) IS NOT NULL) AS labelled_incidents,
       (SELECT top FROM addr) / (SELECT count(*) FROM incidents)::DOUBLE AS hot_address_share
