SELECT CAST(floor(latitude / 0.5) * 0.5 AS DOUBLE) AS cell_lat, CAST(floor(longitude / 0.5) * 0.5 AS DOUBLE) AS cell_lon,
       CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE nivel_risco = 'Alto') AS BIGINT) AS n_alto,
       avg(frp) AS frp_mean
FROM clean GROUP BY 1, 2
