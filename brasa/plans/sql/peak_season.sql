SELECT estacao, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY estacao ORDER BY n DESC, estacao LIMIT 1
