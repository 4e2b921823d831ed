WITH d AS (SELECT DISTINCT * FROM incidents),
v AS (
    SELECT *, row_number() OVER w AS version, lead(reported_at) OVER w AS valid_to,
           lag(dates) OVER w AS p_dates, lag(category) OVER w AS p_category, lag(descript) OVER w AS p_descript,
           lag(dayofweek) OVER w AS p_dayofweek, lag(pddistrict) OVER w AS p_pddistrict,
           lag(resolution) OVER w AS p_resolution, lag(address) OVER w AS p_address, lag(x) OVER w AS p_x, lag(y) OVER w AS p_y
    FROM d WINDOW w AS (PARTITION BY incident_id ORDER BY reported_at)
)
SELECT incident_id, dates, category, descript, dayofweek, pddistrict, resolution, address, x, y, reported_at,
       version::INT AS version, valid_to,
       CASE WHEN version = 1 THEN [] ELSE list_filter([
           CASE WHEN dates IS DISTINCT FROM p_dates THEN 'dates' END,
           CASE WHEN category IS DISTINCT FROM p_category THEN 'category' END,
           CASE WHEN descript IS DISTINCT FROM p_descript THEN 'descript' END,
           CASE WHEN dayofweek IS DISTINCT FROM p_dayofweek THEN 'dayofweek' END,
           CASE WHEN pddistrict IS DISTINCT FROM p_pddistrict THEN 'pddistrict' END,
           CASE WHEN resolution IS DISTINCT FROM p_resolution THEN 'resolution' END,
           CASE WHEN address IS DISTINCT FROM p_address THEN 'address' END,
           CASE WHEN x IS DISTINCT FROM p_x THEN 'x' END,
           CASE WHEN y IS DISTINCT FROM p_y THEN 'y' END
       ], lambda n: n IS NOT NULL) END AS changed_columns
FROM v
