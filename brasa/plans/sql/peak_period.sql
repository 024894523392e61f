SELECT CAST(date_trunc('month', acq_date) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS n
FROM clean WHERE acq_date IS NOT NULL GROUP BY 1 ORDER BY n DESC, month_start LIMIT 1
