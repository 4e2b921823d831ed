-- Flattened pixels of valid images, scaled to -1..1 as float.
SELECT image_id, split, list_transform(flatten(image), lambda v: ((v::DOUBLE - 127.5) / 127.5)::FLOAT) AS pixels
FROM (SELECT DISTINCT * FROM digit_images)
WHERE image IS NOT NULL AND len(image) = 28
       AND coalesce(list_bool_and(list_transform(image, lambda r: coalesce(len(r) = 28, false))), false)
       AND coalesce(list_bool_and(list_transform(image, lambda r: coalesce(list_bool_and(list_transform(r, lambda v: coalesce(v BETWEEN 0 AND 255, false))), true))), false)
