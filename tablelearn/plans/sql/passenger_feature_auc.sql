-- Exact ROC AUC (mid-ranks, ties half credit) of each numeric column as the survival score.
WITH d AS (SELECT DISTINCT * FROM passengers)
SELECT 'pclass' AS feature, count(*) AS row_count, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(1 - pos) > 0 THEN
         sum(CASE WHEN pos = 1 THEN rk ELSE 0 END) / 1.0 / sum(pos) / sum(1 - pos)
         - (sum(pos) + 1) / 2.0 / sum(1 - pos) END AS auc
FROM (SELECT survived AS pos, rank() OVER (ORDER BY pclass::DOUBLE) + (count(*) OVER (PARTITION BY pclass::DOUBLE) - 1) / 2.0 AS rk
      FROM d WHERE pclass IS NOT NULL AND NOT isnan(pclass::DOUBLE))
UNION ALL
SELECT 'age' AS feature, count(*) AS row_count, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(1 - pos) > 0 THEN
         sum(CASE WHEN pos = 1 THEN rk ELSE 0 END) / 1.0 / sum(pos) / sum(1 - pos)
         - (sum(pos) + 1) / 2.0 / sum(1 - pos) END AS auc
FROM (SELECT survived AS pos, rank() OVER (ORDER BY age::DOUBLE) + (count(*) OVER (PARTITION BY age::DOUBLE) - 1) / 2.0 AS rk
      FROM d WHERE age IS NOT NULL AND NOT isnan(age::DOUBLE))
UNION ALL
SELECT 'sibsp' AS feature, count(*) AS row_count, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(1 - pos) > 0 THEN
         sum(CASE WHEN pos = 1 THEN rk ELSE 0 END) / 1.0 / sum(pos) / sum(1 - pos)
         - (sum(pos) + 1) / 2.0 / sum(1 - pos) END AS auc
FROM (SELECT survived AS pos, rank() OVER (ORDER BY sibsp::DOUBLE) + (count(*) OVER (PARTITION BY sibsp::DOUBLE) - 1) / 2.0 AS rk
      FROM d WHERE sibsp IS NOT NULL AND NOT isnan(sibsp::DOUBLE))
UNION ALL
SELECT 'parch' AS feature, count(*) AS row_count, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(1 - pos) > 0 THEN
         sum(CASE WHEN pos = 1 THEN rk ELSE 0 END) / 1.0 / sum(pos) / sum(1 - pos)
         - (sum(pos) + 1) / 2.0 / sum(1 - pos) END AS auc
FROM (SELECT survived AS pos, rank() OVER (ORDER BY parch::DOUBLE) + (count(*) OVER (PARTITION BY parch::DOUBLE) - 1) / 2.0 AS rk
      FROM d WHERE parch IS NOT NULL AND NOT isnan(parch::DOUBLE))
UNION ALL
SELECT 'fare' AS feature, count(*) AS row_count, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(1 - pos) > 0 THEN
         sum(CASE WHEN pos = 1 THEN rk ELSE 0 END) / 1.0 / sum(pos) / sum(1 - pos)
         - (sum(pos) + 1) / 2.0 / sum(1 - pos) END AS auc
FROM (SELECT survived AS pos, rank() OVER (ORDER BY fare::DOUBLE) + (count(*) OVER (PARTITION BY fare::DOUBLE) - 1) / 2.0 AS rk
      FROM d WHERE fare IS NOT NULL AND NOT isnan(fare::DOUBLE))
