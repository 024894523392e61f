WITH {include:_partner_base},
pt AS (
  SELECT p.*,
         regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?') AS ok,
         regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?$', 1) AS dpart,
         regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?$', 2) AS tpart
  FROM pfilled p
), pd AS (
  SELECT *,
         CASE WHEN ok AND regexp_full_match(dpart, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dpart, '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN ok THEN try_strptime(dpart || ' ' || CASE WHEN tpart = '' THEN '00:00:00' ELSE tpart END, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM pt
), pf AS (
  SELECT pd.*, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano,
         CAST(isodow(d) - 1 AS INTEGER) AS dia_semana,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Verão' WHEN month(d) IN (3, 4, 5) THEN 'Outono'
              WHEN month(d) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
         CASE WHEN frp >= cuts.cut_high THEN 'Alto' WHEN frp >= cuts.cut_low THEN 'Médio' ELSE 'Baixo' END AS nivel_risco
  FROM pd CROSS JOIN cuts
), pvals AS (
  SELECT DISTINCT 'estacao' AS column_name, coalesce(estacao, 'nan') AS value FROM pf
  UNION SELECT DISTINCT 'nivel_risco', coalesce(nivel_risco, 'nan') FROM pf
  UNION SELECT DISTINCT 'daynight', coalesce(daynight, 'nan') FROM pf
  UNION SELECT DISTINCT 'satellite', coalesce(satellite, 'nan') FROM pf
), pdict AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, value FROM pvals
), pr AS (
  SELECT min(frp) AS f_lo, max(frp) AS f_hi, min(confidence) AS c_lo, max(confidence) AS c_hi,
         min(latitude) AS la_lo, max(latitude) AS la_hi, min(longitude) AS lo_lo, max(longitude) AS lo_hi FROM pfilled
)
SELECT f.record_ref, f.latitude, f.longitude, f.ts AS datetime, f.satellite, f.daynight, f.scan, f.track, f.confidence, f.frp,
       f.mes, f.ano, f.dia_semana, f.estacao, f.nivel_risco,
       d1.code AS estacao_enc, d2.code AS nivel_risco_enc, d3.code AS daynight_enc, d4.code AS satellite_enc,
       (f.frp - r.f_lo) / CASE WHEN r.f_hi = r.f_lo THEN 1 ELSE r.f_hi - r.f_lo END AS frp_norm,
       (f.confidence - r.c_lo) / CASE WHEN r.c_hi = r.c_lo THEN 1 ELSE r.c_hi - r.c_lo END AS confidence_norm,
       (f.latitude - r.la_lo) / CASE WHEN r.la_hi = r.la_lo THEN 1 ELSE r.la_hi - r.la_lo END AS latitude_norm,
       (f.longitude - r.lo_lo) / CASE WHEN r.lo_hi = r.lo_lo THEN 1 ELSE r.lo_hi - r.lo_lo END AS longitude_norm
FROM pf f CROSS JOIN pr r
JOIN pdict d1 ON d1.column_name = 'estacao' AND d1.value = coalesce(f.estacao, 'nan')
JOIN pdict d2 ON d2.column_name = 'nivel_risco' AND d2.value = coalesce(f.nivel_risco, 'nan')
JOIN pdict d3 ON d3.column_name = 'daynight' AND d3.value = coalesce(f.daynight, 'nan')
JOIN pdict d4 ON d4.column_name = 'satellite' AND d4.value = coalesce(f.satellite, 'nan')
