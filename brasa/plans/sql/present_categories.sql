SELECT 'estacao' AS column_name, d.ordem, d.v AS value
FROM (VALUES (1, 'Verão'), (2, 'Outono'), (3, 'Inverno'), (4, 'Primavera')) d(ordem, v)
WHERE d.v IN (SELECT estacao FROM clean)
UNION ALL
SELECT 'nivel_risco', d.ordem, d.v
FROM (VALUES (1, 'Baixo'), (2, 'Médio'), (3, 'Alto')) d(ordem, v)
WHERE d.v IN (SELECT nivel_risco FROM clean)
