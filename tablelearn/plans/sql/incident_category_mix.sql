-- Latest labelled reports per district, year and category, with the share of the district-year.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
l AS (SELECT pddistrict, year(dates)::INTEGER AS year,
             CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> ''
                  THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS category
      FROM latest WHERE dates IS NOT NULL),
c AS (SELECT pddistrict, year, category, count(*) AS incidents FROM l WHERE category IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY pddistrict, year) AS share FROM c
