-- Stored passenger rows the forest cannot use as stored, with reasons.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY passenger_id, survived, pclass, name, gender, age, sibsp, parch, ticket,
                                            fare, cabin, embarked) AS rn
  FROM passengers),
j AS (
  SELECT passenger_id,
    list_filter([
      CASE WHEN rn > 1 THEN 'repeated_row' END,
      CASE WHEN coalesce(lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) NOT IN ('male', 'female'), true) THEN 'bad_gender' END,
      CASE WHEN lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('male', 'female') AND gender NOT IN ('male', 'female') THEN 'gender_not_clean' END,
      CASE WHEN coalesce(pclass NOT IN (1, 2, 3), true) THEN 'bad_class' END,
      CASE WHEN fare IS NULL OR fare < 0 THEN 'no_fare' END,
      CASE WHEN age IS NULL OR isnan(age) THEN 'no_age' END], lambda v: v IS NOT NULL) AS reasons
  FROM r)
SELECT * FROM j WHERE len(reasons) > 0
