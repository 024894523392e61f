SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY fire_id) - 1 AS BIGINT) AS position, fire_id, brightness
  FROM clean WHERE brightness IS NOT NULL
) WHERE position % 50 = 0
