-- Rejected stored image rows with reasons, and labels naming no image.
WITH l AS (SELECT DISTINCT image_id FROM digit_labels),
r AS (SELECT i.*, row_number() OVER (PARTITION BY i.image_id, i.split, i.image) AS rn,
             i.image_id IN (SELECT image_id FROM l) AS labelled
      FROM digit_images i),
j AS (
  SELECT image_id, list_filter([
    CASE WHEN rn > 1 THEN 'repeated_row' END,
    CASE WHEN image IS NULL THEN 'null_image' END,
    CASE WHEN image IS NOT NULL AND len(image) <> 28 THEN 'bad_height' END,
    CASE WHEN image IS NOT NULL AND NOT coalesce(list_bool_and(list_transform(image, lambda x: coalesce(len(x) = 28, false))), true)
         THEN 'bad_width' END,
    CASE WHEN image IS NOT NULL AND NOT coalesce(list_bool_and(list_transform(image,
           lambda x: coalesce(list_bool_and(list_transform(x, lambda v: coalesce(v BETWEEN 0 AND 255, false))), true))), true)
         THEN 'bad_value' END,
    CASE WHEN NOT labelled THEN 'no_label' END], lambda v: v IS NOT NULL) AS reasons
  FROM r)
SELECT image_id, reasons FROM j WHERE len(reasons) > 0
UNION ALL
SELECT image_id, ['orphan_label'] FROM l WHERE image_id NOT IN (SELECT image_id FROM digit_images)
