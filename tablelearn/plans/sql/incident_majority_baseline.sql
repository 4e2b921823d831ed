-- Hold-out accuracy of always predicting the most frequent training label.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
l AS (SELECT CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END AS label, ('0x' || substr(md5('100:' || incident_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u FROM latest WHERE (CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END) IS NOT NULL),
m AS (SELECT label FROM l WHERE u < 0.7::DOUBLE GROUP BY label ORDER BY count(*) DESC, label ASC LIMIT 1),
t AS (SELECT count(*) AS test_rows, avg(CASE WHEN l.label = m.label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
      FROM l, m WHERE u >= 0.7::DOUBLE)
SELECT m.label AS majority_category, test_rows, accuracy, accuracy * accuracy AS weighted_precision,
       accuracy AS weighted_recall
FROM t, m
