-- Stored report rows unfit for training or mapping, with every reason.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id, dates, category, descript, dayofweek, pddistrict,
                                            resolution, address, x, y, reported_at) AS rn
  FROM incidents),
j AS (
  SELECT incident_id, reported_at,
    list_filter([CASE WHEN rn > 1 THEN 'repeated_row' END,
      CASE WHEN coalesce(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '', true) THEN 'no_category' END,
      CASE WHEN coalesce(trim(descript, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '', true) THEN 'no_text' END,
      CASE WHEN dates IS NULL THEN 'no_date' END,
      CASE WHEN x IS NULL OR y IS NULL OR (x = 0 AND y = 0) THEN 'bad_location' END], lambda v: v IS NOT NULL) AS reasons
  FROM r)
SELECT * FROM j WHERE len(reasons) > 0
