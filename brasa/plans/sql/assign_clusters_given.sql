WITH {include:_cluster_assign}
SELECT model_id, fire_id, CAST(cluster_id AS INTEGER) AS cluster_id, sqrt(d2) AS distance, latitude, longitude FROM assigned
