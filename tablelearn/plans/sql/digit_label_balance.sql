-- Usable labelled images per split and digit with the split's share.
WITH v AS (SELECT image_id, split FROM (SELECT DISTINCT * FROM digit_images) WHERE image IS NOT NULL AND len(image) = 28
       AND coalesce(list_bool_and(list_transform(image, lambda r: coalesce(len(r) = 28, false))), false)
       AND coalesce(list_bool_and(list_transform(image, lambda r: coalesce(list_bool_and(list_transform(r, lambda v: coalesce(v BETWEEN 0 AND 255, false))), true))), false)),
c AS (SELECT split, label, count(*) AS images FROM v JOIN (SELECT DISTINCT * FROM digit_labels) USING (image_id)
      GROUP BY split, label)
SELECT split, label, images, images / sum(images) OVER (PARTITION BY split) AS share FROM c
