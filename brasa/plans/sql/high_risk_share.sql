SELECT CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE nivel_risco = 'Alto') AS BIGINT) AS n_alto,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE nivel_risco = 'Alto') / count(*) END AS pct_alto
FROM clean
