-- Incidents per map cell and per block of neighbouring cells, with the block's z score.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
c AS (SELECT floor(x * 200)::INTEGER AS cell_x, floor(y * 200)::INTEGER AS cell_y, count(*) AS incidents
      FROM latest WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT (x = 0 AND y = 0) GROUP BY 1, 2),
a AS (SELECT count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM c),
b AS (SELECT c.cell_x, c.cell_y, c.incidents, sum(o.incidents)::BIGINT AS block_incidents, count(*) AS w
      FROM c JOIN c AS o ON abs(c.cell_x - o.cell_x) <= 1 AND abs(c.cell_y - o.cell_y) <= 1 GROUP BY 1, 2, 3)
SELECT cell_x, cell_y, incidents, block_incidents,
       CASE WHEN n > 1 AND w < n AND s > 0 THEN (block_incidents - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM b, a
