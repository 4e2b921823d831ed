-- Missing and distinct values per column of the distinct passenger rows.
WITH d AS (SELECT DISTINCT * FROM passengers)
SELECT 'passenger_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE passenger_id IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT (passenger_id IS NULL) THEN passenger_id END) AS distinct_values FROM d
UNION ALL
SELECT 'survived' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE survived IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT (survived IS NULL) THEN survived END) AS distinct_values FROM d
UNION ALL
SELECT 'pclass' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pclass IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT (pclass IS NULL) THEN pclass END) AS distinct_values FROM d
UNION ALL
SELECT 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL OR trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS missing,
       count(DISTINCT CASE WHEN NOT (name IS NULL OR trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN name END) AS distinct_values FROM d
UNION ALL
SELECT 'gender' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE gender IS NULL OR trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS missing,
       count(DISTINCT CASE WHEN NOT (gender IS NULL OR trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN gender END) AS distinct_values FROM d
UNION ALL
SELECT 'age' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS missing,
       count(DISTINCT CASE WHEN NOT (age IS NULL OR isnan(age)) THEN age END) AS distinct_values FROM d
UNION ALL
SELECT 'sibsp' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sibsp IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT (sibsp IS NULL) THEN sibsp END) AS distinct_values FROM d
UNION ALL
SELECT 'parch' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE parch IS NULL) AS missing,
       count(DISTINCT CASE WHEN NOT (parch IS NULL) THEN parch END) AS distinct_values FROM d
UNION ALL
SELECT 'ticket' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ticket IS NULL OR trim(ticket, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS missing,
       count(DISTINCT CASE WHEN NOT (ticket IS NULL OR trim(ticket, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN ticket END) AS distinct_values FROM d
UNION ALL
SELECT 'fare' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) AS missing,
       count(DISTINCT CASE WHEN NOT (fare IS NULL OR isnan(fare)) THEN fare END) AS distinct_values FROM d
UNION ALL
SELECT 'cabin' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cabin IS NULL OR trim(cabin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS missing,
       count(DISTINCT CASE WHEN NOT (cabin IS NULL OR trim(cabin, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN cabin END) AS distinct_values FROM d
UNION ALL
SELECT 'embarked' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE embarked IS NULL OR trim(embarked, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS missing,
       count(DISTINCT CASE WHEN NOT (embarked IS NULL OR trim(embarked, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN embarked END) AS distinct_values FROM d
