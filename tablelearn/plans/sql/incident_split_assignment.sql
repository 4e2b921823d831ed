-- Part of every distinct incident from the seed-100 MD5 draw.
SELECT incident_id, u, CASE WHEN u < 0.7::DOUBLE THEN 'train' ELSE 'test' END AS part
FROM (SELECT incident_id, ('0x' || substr(md5('100:' || incident_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u FROM (SELECT DISTINCT incident_id FROM incidents))
