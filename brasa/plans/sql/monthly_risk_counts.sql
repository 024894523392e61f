SELECT mes, nivel_risco, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY mes, nivel_risco
