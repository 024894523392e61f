WITH {include:_partner_links}
SELECT 'modis' AS source, fire_id, CAST(NULL AS VARCHAR) AS record_ref, latitude, longitude, acq_date, frp, confidence, nivel_risco,
       (SELECT CAST(count(*) AS BIGINT) FROM linked WHERE linked.fire_id = clean.fire_id) AS n_partner FROM clean
UNION ALL
SELECT 'partner', NULL, record_ref, latitude, longitude, d, frp, confidence, nivel_risco, 1 FROM linked WHERE fire_id IS NULL
