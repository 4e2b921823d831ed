-- Missing ages of distinct passengers filled with the mean known age.
WITH d AS (SELECT DISTINCT * FROM passengers),
m AS (SELECT avg(age) AS mean FROM d WHERE age IS NOT NULL AND NOT isnan(age))
SELECT passenger_id, age, CASE WHEN age IS NULL OR isnan(age) THEN m.mean ELSE age END AS age_imputed FROM d, m
