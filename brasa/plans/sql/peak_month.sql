SELECT mes, ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][mes] AS mes_nome,
       CAST(n AS BIGINT) AS n
FROM (SELECT mes, count(*) AS n FROM clean WHERE mes IS NOT NULL GROUP BY mes)
ORDER BY n DESC, mes LIMIT 1
