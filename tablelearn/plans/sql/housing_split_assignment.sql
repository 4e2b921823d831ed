-- Part of every distinct tract from the seed-100 MD5 draw.
SELECT tract_id, u, CASE WHEN u < 0.7::DOUBLE THEN 'train' ELSE 'test' END AS part
FROM (SELECT tract_id, ('0x' || substr(md5('100:' || tract_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
      FROM (SELECT DISTINCT tract_id FROM tracts))
