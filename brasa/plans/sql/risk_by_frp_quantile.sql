WITH {include:_partner_base}
SELECT p.record_ref, p.frp, c.cut_low, c.cut_high,
       CASE WHEN p.frp >= c.cut_high THEN 'Alto' WHEN p.frp >= c.cut_low THEN 'Médio' ELSE 'Baixo' END AS nivel_risco
FROM pfilled p CROSS JOIN cuts c
