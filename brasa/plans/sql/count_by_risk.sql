SELECT d.ordem, d.nivel_risco, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES (1, 'Baixo'), (2, 'Médio'), (3, 'Alto')) d(ordem, nivel_risco)
LEFT JOIN (SELECT nivel_risco, count(*) AS n FROM clean GROUP BY nivel_risco) c USING (nivel_risco)
