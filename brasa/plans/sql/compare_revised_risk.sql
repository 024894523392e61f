WITH early AS (
  SELECT fire_id, brightness FROM raw WHERE version = '6.1NRT' AND brightness IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fire_id ORDER BY ingested_at, brightness DESC) = 1
), final AS (
  SELECT fire_id, brightness FROM raw WHERE version = '61.03' AND brightness IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fire_id ORDER BY ingested_at DESC, brightness DESC) = 1
), levels AS (
  SELECT * FROM (VALUES ('Baixo', -1e9, 340), ('Médio', 340, 370), ('Alto', 370, 1e9)) AS v(risk, low, high)
), counted AS (
  SELECT a.risk AS early_risk, b.risk AS final_risk, count(e.fire_id) AS n,
         avg(e.brightness) AS early_brightness, avg(f.brightness) AS final_brightness
  FROM levels a CROSS JOIN levels b
  LEFT JOIN (early e JOIN final f USING (fire_id))
    ON e.brightness >= a.low AND e.brightness < a.high AND f.brightness >= b.low AND f.brightness < b.high
  GROUP BY 1, 2
)
SELECT early_risk, final_risk, n, coalesce(100.0 * n / nullif(sum(n) OVER (PARTITION BY early_risk), 0), 0.0) AS pct,
       early_brightness, final_brightness
FROM counted
