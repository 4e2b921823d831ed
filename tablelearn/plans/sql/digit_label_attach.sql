-- Images paired with their labels by id.
SELECT i.image_id, i.split, l.label, len(i.image)::INTEGER AS height
FROM (SELECT DISTINCT * FROM digit_images) i JOIN (SELECT DISTINCT * FROM digit_labels) l USING (image_id)
