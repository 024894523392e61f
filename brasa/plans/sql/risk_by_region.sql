WITH ring AS (
  SELECT state_id, unnest(rings) AS points FROM state_boundaries
), edge AS (
  SELECT state_id, points[i].longitude AS x1, points[i].latitude AS y1,
         points[i + 1].longitude AS x2, points[i + 1].latitude AS y2
  FROM (SELECT state_id, points, unnest(range(1, len(points))) AS i FROM ring)
), edges AS (
  SELECT * FROM edge WHERE NOT (isnan(x1) OR isnan(y1) OR isnan(x2) OR isnan(y2))
), inside AS (
  SELECT c.fire_id, e.state_id
  FROM clean c JOIN edges e ON (e.y1 > c.latitude) <> (e.y2 > c.latitude)
    AND c.longitude < e.x1 + (c.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY 1, 2 HAVING count(*) % 2 = 1
), placed AS (
  SELECT i.state_id, c.nivel_risco FROM clean c LEFT JOIN inside i USING (fire_id)
), counted AS (
  SELECT state_id, count(*) AS n, count(*) FILTER (WHERE nivel_risco = 'Alto') AS n_alto FROM placed GROUP BY 1
)
SELECT s.state_id, s.state_name, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(n_alto, 0) AS BIGINT) AS n_alto,
       CASE WHEN n > 0 THEN 100.0 * n_alto / n ELSE 0.0 END AS pct_alto
FROM state_boundaries s LEFT JOIN counted USING (state_id)
UNION ALL
SELECT NULL, NULL, n, n_alto, 100.0 * n_alto / n FROM counted WHERE state_id IS NULL
