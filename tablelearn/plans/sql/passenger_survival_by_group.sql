-- Distinct passengers, survivors and survival rate per class and normalized gender.
WITH d AS (SELECT pclass, survived,
                  CASE WHEN lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS gender
           FROM (SELECT DISTINCT * FROM passengers))
SELECT pclass, gender, count(*) AS passengers, sum(survived)::BIGINT AS survivors, avg(survived::DOUBLE) AS survival_rate
FROM d GROUP BY pclass, gender
