-- Latest labelled reports per category and resolution, with the share of the category.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
l AS (SELECT CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> ''
                  THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS category,
             resolution
      FROM latest),
c AS (SELECT category, resolution, count(*) AS incidents FROM l WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY category) AS share FROM c
