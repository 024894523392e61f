SELECT d.ordem, d.periodo_dia, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES (1, 'Madrugada'), (2, 'Manhã'), (3, 'Tarde'), (4, 'Noite')) d(ordem, periodo_dia)
LEFT JOIN (SELECT periodo_dia, count(*) AS n FROM clean GROUP BY periodo_dia) c USING (periodo_dia)
