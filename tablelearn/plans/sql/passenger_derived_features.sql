-- Title, deck, family size, ticket group size and fare per person of every distinct passenger.
WITH d AS (SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS space FROM (SELECT DISTINCT * FROM passengers)),
p AS (SELECT *, instr(name, ',') AS comma, instr(substr(name, instr(name, ',') + 1), '.') AS stop FROM d)
SELECT passenger_id,
       CASE WHEN comma > 0 AND stop > 0 THEN nullif(lower(trim(substr(name, comma + 1, stop - 1), space)), '') END AS title,
       nullif(upper(substr(trim(cabin, space), 1, 1)), '') AS deck,
       (sibsp + parch + 1)::INTEGER AS family_size,
       count(*) OVER (PARTITION BY ticket) AS ticket_group_size,
       CASE WHEN NOT isnan(fare) THEN fare / count(*) OVER (PARTITION BY ticket) END AS fare_per_person
FROM p
