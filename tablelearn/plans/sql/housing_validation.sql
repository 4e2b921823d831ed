-- Stored tract rows the regression cannot use, with reasons and bad columns.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tract_id, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, medv) AS rn
  FROM tracts),
j AS (
  SELECT tract_id,
    list_filter([
      CASE WHEN rn > 1 THEN 'repeated_row' END,
      CASE WHEN x1 IS NULL OR x2 IS NULL OR x3 IS NULL OR x4 IS NULL OR x5 IS NULL OR x6 IS NULL OR x7 IS NULL
                OR x8 IS NULL OR x9 IS NULL OR x10 IS NULL OR x11 IS NULL OR x12 IS NULL OR x13 IS NULL
           THEN 'missing_feature' END,
      CASE WHEN coalesce(isnan(x1) OR isnan(x2) OR isnan(x3) OR isnan(x5) OR isnan(x6) OR isnan(x7) OR isnan(x8)
                OR isnan(x11) OR isnan(x12) OR isnan(x13), false) THEN 'nan_feature' END,
      CASE WHEN medv IS NULL OR isnan(medv) THEN 'missing_label' END], lambda x: x IS NOT NULL) AS reasons,
    list_filter([
      CASE WHEN medv IS NULL OR isnan(medv) THEN 'medv' END,
      CASE WHEN x1 IS NULL OR isnan(x1) THEN 'x1' END,
      CASE WHEN x10 IS NULL THEN 'x10' END,
      CASE WHEN x11 IS NULL OR isnan(x11) THEN 'x11' END,
      CASE WHEN x12 IS NULL OR isnan(x12) THEN 'x12' END,
      CASE WHEN x13 IS NULL OR isnan(x13) THEN 'x13' END,
      CASE WHEN x2 IS NULL OR isnan(x2) THEN 'x2' END,
      CASE WHEN x3 IS NULL OR isnan(x3) THEN 'x3' END,
      CASE WHEN x4 IS NULL THEN 'x4' END,
      CASE WHEN x5 IS NULL OR isnan(x5) THEN 'x5' END,
      CASE WHEN x6 IS NULL OR isnan(x6) THEN 'x6' END,
      CASE WHEN x7 IS NULL OR isnan(x7) THEN 'x7' END,
      CASE WHEN x8 IS NULL OR isnan(x8) THEN 'x8' END,
      CASE WHEN x9 IS NULL THEN 'x9' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM r)
SELECT tract_id, reasons, bad_columns FROM j WHERE len(reasons) > 0
