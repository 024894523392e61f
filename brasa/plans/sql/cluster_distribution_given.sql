WITH {include:_cluster_assign}
SELECT model_id, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY model_id) AS pct
FROM assigned GROUP BY model_id, cluster_id
