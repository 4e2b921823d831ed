-- Normalized gender numbered by falling passenger count, ties alphabetical.
WITH d AS (SELECT passenger_id, CASE WHEN lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS gender
           FROM (SELECT DISTINCT * FROM passengers)),
i AS (SELECT gender, (row_number() OVER (ORDER BY count(*) DESC, gender ASC) - 1)::DOUBLE AS gender_index
      FROM d WHERE gender IS NOT NULL GROUP BY gender)
SELECT d.passenger_id, d.gender, i.gender_index FROM d LEFT JOIN i USING (gender)
