WITH {include:_cluster_assign}
SELECT k.model_id, CAST(k.k AS INTEGER) AS k, CAST(coalesce(s.n, 0) AS BIGINT) AS n, coalesce(s.inertia, 0.0) AS inertia
FROM (SELECT model_id, count(*) AS k FROM cents GROUP BY model_id) k
LEFT JOIN (SELECT model_id, count(*) AS n, sum(d2) AS inertia FROM assigned GROUP BY model_id) s USING (model_id)
