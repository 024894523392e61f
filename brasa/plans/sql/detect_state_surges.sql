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
), daily AS (
  SELECT i.state_id, c.acq_date, count(*) AS n, count(*) FILTER (WHERE c.nivel_risco = 'Alto') AS n_alto
  FROM clean c JOIN inside i USING (fire_id) WHERE c.acq_date IS NOT NULL GROUP BY 1, 2
), base AS (
  SELECT d.state_id, d.acq_date, d.n, d.n_alto, avg(coalesce(p.n, 0)) AS mean, stddev_pop(coalesce(p.n, 0)) AS deviation
  FROM daily d CROSS JOIN range(1, 29) AS back(days)
  LEFT JOIN daily p ON p.state_id = d.state_id AND p.acq_date = d.acq_date - CAST(back.days AS INTEGER)
  GROUP BY ALL
)
SELECT state_id, state_name, acq_date, CAST(n AS BIGINT) AS n, CAST(n_alto AS BIGINT) AS n_alto, mean AS baseline_mean
FROM base JOIN state_boundaries USING (state_id)
WHERE n > mean + 3 * deviation + 1e-9 AND acq_date >= (SELECT min(acq_date) FROM clean) + 28
