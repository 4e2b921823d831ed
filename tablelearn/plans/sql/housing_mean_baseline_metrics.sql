-- Hold-out error of predicting the training mean for every test tract.
WITH d AS (SELECT DISTINCT * FROM tracts),
v AS (
  SELECT *, ('0x' || substr(md5('100:' || tract_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u FROM d
  WHERE coalesce(NOT (x1 IS NULL OR x2 IS NULL OR x3 IS NULL OR x4 IS NULL OR x5 IS NULL OR x6 IS NULL OR x7 IS NULL
        OR x8 IS NULL OR x9 IS NULL OR x10 IS NULL OR x11 IS NULL OR x12 IS NULL OR x13 IS NULL OR medv IS NULL
        OR isnan(x1) OR isnan(x2) OR isnan(x3) OR isnan(x5) OR isnan(x6) OR isnan(x7) OR isnan(x8)
        OR isnan(x11) OR isnan(x12) OR isnan(x13) OR isnan(medv)), false)),
m AS (SELECT avg(medv) AS train_mean FROM v WHERE u < 0.7::DOUBLE),
t AS (SELECT medv, train_mean FROM v, m WHERE u >= 0.7::DOUBLE)
SELECT any_value(train_mean) AS train_mean,
       avg(abs(medv - train_mean)) AS mae,
       sqrt(avg((medv - train_mean) * (medv - train_mean))) AS rmse,
       CASE WHEN var_pop(medv) > 0 THEN 1 - avg((medv - train_mean) * (medv - train_mean)) / var_pop(medv) END AS r2
FROM t
