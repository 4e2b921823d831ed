-- Distinct reports that pass every check.
WITH d AS (SELECT DISTINCT * FROM incidents),
j AS (SELECT *, list_filter([CASE WHEN coalesce(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '', true) THEN 'no_category' END,
      CASE WHEN coalesce(trim(descript, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '', true) THEN 'no_text' END,
      CASE WHEN dates IS NULL THEN 'no_date' END,
      CASE WHEN x IS NULL OR y IS NULL OR (x = 0 AND y = 0) THEN 'bad_location' END], lambda v: v IS NOT NULL) AS reasons FROM d)
SELECT * EXCLUDE (reasons) FROM j WHERE len(reasons) = 0
