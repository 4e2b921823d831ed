-- Labels of latest reports numbered by falling incident count, ties by label.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
c AS (SELECT CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS category, count(*) AS incidents FROM latest WHERE (CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END) IS NOT NULL GROUP BY 1)
SELECT category, incidents, (row_number() OVER (ORDER BY incidents DESC, category ASC) - 1)::DOUBLE AS label_index FROM c
