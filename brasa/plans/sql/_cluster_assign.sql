pts AS (
  SELECT fire_id, latitude, longitude, brightness, frp FROM clean
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND brightness IS NOT NULL AND frp IS NOT NULL
), cents AS (SELECT DISTINCT model_id, cluster_id, latitude, longitude, brightness, frp FROM kmeans_centroids),
d AS (
  SELECT c.model_id, p.fire_id, c.cluster_id, p.latitude, p.longitude,
         (p.latitude - c.latitude) * (p.latitude - c.latitude) + (p.longitude - c.longitude) * (p.longitude - c.longitude)
         + (p.brightness - c.brightness) * (p.brightness - c.brightness) + (p.frp - c.frp) * (p.frp - c.frp) AS d2
  FROM pts p CROSS JOIN cents c
), assigned AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY model_id, fire_id ORDER BY d2, cluster_id) = 1
)
