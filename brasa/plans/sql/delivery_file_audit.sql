WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(acq_date, '%Y-%m-%d') AS DATE) END AS d FROM raw
), a AS (
  SELECT file_name, count(*) AS n_rows, count(DISTINCT fire_id) AS n_fire_ids, min(d) AS min_acq_date, max(d) AS max_acq_date,
         count(*) FILTER (WHERE d IS NULL) AS n_bad_dates, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM p GROUP BY file_name
), b AS (SELECT file_name, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM raw) GROUP BY file_name)
SELECT a.file_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_rows AS BIGINT) AS n_distinct_rows,
       CAST(n_fire_ids AS BIGINT) AS n_fire_ids, min_acq_date, max_acq_date, CAST(n_bad_dates AS BIGINT) AS n_bad_dates,
       first_ingested_at, last_ingested_at
FROM a JOIN b USING (file_name)
