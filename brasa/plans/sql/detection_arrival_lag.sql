WITH r AS (
  SELECT fire_id, ingested_at, CAST(try_strptime(acq_date, '%Y-%m-%d') AS DATE) AS d
  FROM (SELECT DISTINCT * FROM raw)
  WHERE version = '6.1NRT' AND regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(acq_date, '%Y-%m-%d') IS NOT NULL
)
SELECT CAST(floor((epoch_us(ingested_at) - CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400000000) / 86400000000.0) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT fire_id) AS BIGINT) AS n_fire_ids
FROM r GROUP BY 1
