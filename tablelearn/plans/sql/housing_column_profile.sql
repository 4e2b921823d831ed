-- Missing counts and statistics of every tract column over all stored rows.
SELECT 'x1' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x1 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x1::DOUBLE)) AS nans,
       avg(x1::DOUBLE) FILTER (WHERE NOT isnan(x1::DOUBLE)) AS mean, stddev_samp(x1::DOUBLE) FILTER (WHERE NOT isnan(x1::DOUBLE)) AS stddev,
       min(x1::DOUBLE) FILTER (WHERE NOT isnan(x1::DOUBLE)) AS min, max(x1::DOUBLE) FILTER (WHERE NOT isnan(x1::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x2' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x2 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x2::DOUBLE)) AS nans,
       avg(x2::DOUBLE) FILTER (WHERE NOT isnan(x2::DOUBLE)) AS mean, stddev_samp(x2::DOUBLE) FILTER (WHERE NOT isnan(x2::DOUBLE)) AS stddev,
       min(x2::DOUBLE) FILTER (WHERE NOT isnan(x2::DOUBLE)) AS min, max(x2::DOUBLE) FILTER (WHERE NOT isnan(x2::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x3' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x3 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x3::DOUBLE)) AS nans,
       avg(x3::DOUBLE) FILTER (WHERE NOT isnan(x3::DOUBLE)) AS mean, stddev_samp(x3::DOUBLE) FILTER (WHERE NOT isnan(x3::DOUBLE)) AS stddev,
       min(x3::DOUBLE) FILTER (WHERE NOT isnan(x3::DOUBLE)) AS min, max(x3::DOUBLE) FILTER (WHERE NOT isnan(x3::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x4' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x4 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x4::DOUBLE)) AS nans,
       avg(x4::DOUBLE) FILTER (WHERE NOT isnan(x4::DOUBLE)) AS mean, stddev_samp(x4::DOUBLE) FILTER (WHERE NOT isnan(x4::DOUBLE)) AS stddev,
       min(x4::DOUBLE) FILTER (WHERE NOT isnan(x4::DOUBLE)) AS min, max(x4::DOUBLE) FILTER (WHERE NOT isnan(x4::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x5' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x5 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x5::DOUBLE)) AS nans,
       avg(x5::DOUBLE) FILTER (WHERE NOT isnan(x5::DOUBLE)) AS mean, stddev_samp(x5::DOUBLE) FILTER (WHERE NOT isnan(x5::DOUBLE)) AS stddev,
       min(x5::DOUBLE) FILTER (WHERE NOT isnan(x5::DOUBLE)) AS min, max(x5::DOUBLE) FILTER (WHERE NOT isnan(x5::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x6' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x6 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x6::DOUBLE)) AS nans,
       avg(x6::DOUBLE) FILTER (WHERE NOT isnan(x6::DOUBLE)) AS mean, stddev_samp(x6::DOUBLE) FILTER (WHERE NOT isnan(x6::DOUBLE)) AS stddev,
       min(x6::DOUBLE) FILTER (WHERE NOT isnan(x6::DOUBLE)) AS min, max(x6::DOUBLE) FILTER (WHERE NOT isnan(x6::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x7' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x7 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x7::DOUBLE)) AS nans,
       avg(x7::DOUBLE) FILTER (WHERE NOT isnan(x7::DOUBLE)) AS mean, stddev_samp(x7::DOUBLE) FILTER (WHERE NOT isnan(x7::DOUBLE)) AS stddev,
       min(x7::DOUBLE) FILTER (WHERE NOT isnan(x7::DOUBLE)) AS min, max(x7::DOUBLE) FILTER (WHERE NOT isnan(x7::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x8' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x8 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x8::DOUBLE)) AS nans,
       avg(x8::DOUBLE) FILTER (WHERE NOT isnan(x8::DOUBLE)) AS mean, stddev_samp(x8::DOUBLE) FILTER (WHERE NOT isnan(x8::DOUBLE)) AS stddev,
       min(x8::DOUBLE) FILTER (WHERE NOT isnan(x8::DOUBLE)) AS min, max(x8::DOUBLE) FILTER (WHERE NOT isnan(x8::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x9' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x9 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x9::DOUBLE)) AS nans,
       avg(x9::DOUBLE) FILTER (WHERE NOT isnan(x9::DOUBLE)) AS mean, stddev_samp(x9::DOUBLE) FILTER (WHERE NOT isnan(x9::DOUBLE)) AS stddev,
       min(x9::DOUBLE) FILTER (WHERE NOT isnan(x9::DOUBLE)) AS min, max(x9::DOUBLE) FILTER (WHERE NOT isnan(x9::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x10' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x10 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x10::DOUBLE)) AS nans,
       avg(x10::DOUBLE) FILTER (WHERE NOT isnan(x10::DOUBLE)) AS mean, stddev_samp(x10::DOUBLE) FILTER (WHERE NOT isnan(x10::DOUBLE)) AS stddev,
       min(x10::DOUBLE) FILTER (WHERE NOT isnan(x10::DOUBLE)) AS min, max(x10::DOUBLE) FILTER (WHERE NOT isnan(x10::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x11' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x11 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x11::DOUBLE)) AS nans,
       avg(x11::DOUBLE) FILTER (WHERE NOT isnan(x11::DOUBLE)) AS mean, stddev_samp(x11::DOUBLE) FILTER (WHERE NOT isnan(x11::DOUBLE)) AS stddev,
       min(x11::DOUBLE) FILTER (WHERE NOT isnan(x11::DOUBLE)) AS min, max(x11::DOUBLE) FILTER (WHERE NOT isnan(x11::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x12' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x12 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x12::DOUBLE)) AS nans,
       avg(x12::DOUBLE) FILTER (WHERE NOT isnan(x12::DOUBLE)) AS mean, stddev_samp(x12::DOUBLE) FILTER (WHERE NOT isnan(x12::DOUBLE)) AS stddev,
       min(x12::DOUBLE) FILTER (WHERE NOT isnan(x12::DOUBLE)) AS min, max(x12::DOUBLE) FILTER (WHERE NOT isnan(x12::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'x13' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE x13 IS NULL) AS nulls, count(*) FILTER (WHERE isnan(x13::DOUBLE)) AS nans,
       avg(x13::DOUBLE) FILTER (WHERE NOT isnan(x13::DOUBLE)) AS mean, stddev_samp(x13::DOUBLE) FILTER (WHERE NOT isnan(x13::DOUBLE)) AS stddev,
       min(x13::DOUBLE) FILTER (WHERE NOT isnan(x13::DOUBLE)) AS min, max(x13::DOUBLE) FILTER (WHERE NOT isnan(x13::DOUBLE)) AS max
FROM tracts
UNION ALL
SELECT 'medv' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE medv IS NULL) AS nulls, count(*) FILTER (WHERE isnan(medv::DOUBLE)) AS nans,
       avg(medv::DOUBLE) FILTER (WHERE NOT isnan(medv::DOUBLE)) AS mean, stddev_samp(medv::DOUBLE) FILTER (WHERE NOT isnan(medv::DOUBLE)) AS stddev,
       min(medv::DOUBLE) FILTER (WHERE NOT isnan(medv::DOUBLE)) AS min, max(medv::DOUBLE) FILTER (WHERE NOT isnan(medv::DOUBLE)) AS max
FROM tracts
