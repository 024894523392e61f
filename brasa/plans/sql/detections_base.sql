WITH raw AS (
  SELECT CAST(fire_id AS BIGINT) AS fire_id,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(brightness) THEN NULL ELSE brightness END AS brightness,
         CASE WHEN isnan(scan) THEN NULL ELSE scan END AS scan,
         CASE WHEN isnan(track) THEN NULL ELSE track END AS track,
         CASE WHEN acq_date IN ({TOKENS}) THEN NULL ELSE acq_date END AS acq_date,
         CAST(acq_time AS INTEGER) AS acq_time,
         CASE WHEN satellite IN ({TOKENS}) THEN NULL ELSE satellite END AS satellite,
         CASE WHEN instrument IN ({TOKENS}) THEN NULL ELSE instrument END AS instrument,
         CAST(confidence AS INTEGER) AS confidence,
         CASE WHEN version IN ({TOKENS}) THEN NULL ELSE version END AS version,
         CASE WHEN isnan(bright_t31) THEN NULL ELSE bright_t31 END AS bright_t31,
         CASE WHEN isnan(frp) THEN NULL ELSE frp END AS frp,
         CASE WHEN daynight IN ({TOKENS}) THEN NULL ELSE daynight END AS daynight,
         CAST("type" AS INTEGER) AS "type",
         CASE WHEN file_name IN ({TOKENS}) THEN NULL ELSE file_name END AS file_name,
         ingested_at
  FROM modis_detections
), current_rows AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (
    PARTITION BY fire_id
    ORDER BY ingested_at DESC NULLS LAST, version DESC NULLS LAST, file_name DESC NULLS LAST,
             fire_id DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
             brightness DESC NULLS LAST, scan DESC NULLS LAST, track DESC NULLS LAST,
             acq_date DESC NULLS LAST, acq_time DESC NULLS LAST, satellite DESC NULLS LAST,
             instrument DESC NULLS LAST, confidence DESC NULLS LAST, version DESC NULLS LAST,
             bright_t31 DESC NULLS LAST, frp DESC NULLS LAST, daynight DESC NULLS LAST,
             "type" DESC NULLS LAST, file_name DESC NULLS LAST, ingested_at DESC NULLS LAST) = 1
), medians AS (
  SELECT quantile_cont(latitude, 0.5) AS latitude, quantile_cont(longitude, 0.5) AS longitude,
         quantile_cont(brightness, 0.5) AS brightness, quantile_cont(scan, 0.5) AS scan,
         quantile_cont(track, 0.5) AS track,
         quantile_cont(CAST(acq_time AS DOUBLE), 0.5) AS acq_time,
         quantile_cont(CAST(confidence AS DOUBLE), 0.5) AS confidence,
         quantile_cont(bright_t31, 0.5) AS bright_t31, quantile_cont(frp, 0.5) AS frp,
         quantile_cont(CAST("type" AS DOUBLE), 0.5) AS "type"
  FROM current_rows
), modes AS (
  SELECT
    (SELECT acq_date FROM current_rows WHERE acq_date IS NOT NULL GROUP BY acq_date ORDER BY count(*) DESC, acq_date LIMIT 1) AS acq_date,
    (SELECT satellite FROM current_rows WHERE satellite IS NOT NULL GROUP BY satellite ORDER BY count(*) DESC, satellite LIMIT 1) AS satellite,
    (SELECT instrument FROM current_rows WHERE instrument IS NOT NULL GROUP BY instrument ORDER BY count(*) DESC, instrument LIMIT 1) AS instrument,
    (SELECT version FROM current_rows WHERE version IS NOT NULL GROUP BY version ORDER BY count(*) DESC, version LIMIT 1) AS version,
    (SELECT daynight FROM current_rows WHERE daynight IS NOT NULL GROUP BY daynight ORDER BY count(*) DESC, daynight LIMIT 1) AS daynight
), imputed AS (
  SELECT c.fire_id,
         coalesce(c.latitude, m.latitude) AS latitude,
         coalesce(c.longitude, m.longitude) AS longitude,
         coalesce(c.brightness, m.brightness) AS brightness,
         coalesce(c.scan, m.scan) AS scan,
         coalesce(c.track, m.track) AS track,
         coalesce(c.acq_date, o.acq_date) AS acq_date,
         coalesce(CAST(c.acq_time AS DOUBLE), m.acq_time) AS acq_time,
         coalesce(c.satellite, o.satellite) AS satellite,
         coalesce(c.instrument, o.instrument) AS instrument,
         coalesce(CAST(c.confidence AS DOUBLE), m.confidence) AS confidence,
         coalesce(c.version, o.version) AS version,
         coalesce(c.bright_t31, m.bright_t31) AS bright_t31,
         coalesce(c.frp, m.frp) AS frp,
         coalesce(c.daynight, o.daynight) AS daynight,
         coalesce(CAST(c."type" AS DOUBLE), m."type") AS "type",
         c.file_name, c.ingested_at
  FROM current_rows c CROSS JOIN medians m CROSS JOIN modes o
), featured AS (
  SELECT fire_id, latitude, longitude, brightness, scan, track,
         CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(acq_date, '%Y-%m-%d') AS DATE) END AS acq_date,
         acq_time, satellite, instrument, confidence, version, bright_t31, frp, daynight,
         "type", file_name, ingested_at
  FROM imputed
), featured2 AS (
  SELECT *,
         CAST(month(acq_date) AS INTEGER) AS mes,
         CAST(year(acq_date) AS INTEGER) AS ano,
         CAST(isodow(acq_date) - 1 AS INTEGER) AS dia_semana,
         CAST(trunc(acq_time / 100) AS INTEGER) AS hora,
         CASE WHEN brightness >= 370 THEN 'Alto' WHEN brightness >= 340 THEN 'Médio' ELSE 'Baixo' END AS nivel_risco
  FROM featured
), featured3 AS (
  SELECT *,
         CASE WHEN mes IN (12, 1, 2) THEN 'Verão' WHEN mes IN (3, 4, 5) THEN 'Outono'
              WHEN mes IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
         CASE WHEN hora >= 6 AND hora < 12 THEN 'Manhã' WHEN hora >= 12 AND hora < 18 THEN 'Tarde'
              WHEN hora >= 18 AND hora < 24 THEN 'Noite' ELSE 'Madrugada' END AS periodo_dia
  FROM featured2
), dict_values AS (
  SELECT DISTINCT 'estacao' AS column_name, coalesce(estacao, 'nan') AS value FROM featured3
  UNION SELECT DISTINCT 'periodo_dia', coalesce(periodo_dia, 'nan') FROM featured3
  UNION SELECT DISTINCT 'nivel_risco', coalesce(nivel_risco, 'nan') FROM featured3
  UNION SELECT DISTINCT 'daynight', coalesce(daynight, 'nan') FROM featured3
  UNION SELECT DISTINCT 'satellite', coalesce(satellite, 'nan') FROM featured3
), dictionary AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, value
  FROM dict_values
), ranges AS (
  SELECT min(brightness) AS b_lo, max(brightness) AS b_hi, min(frp) AS f_lo, max(frp) AS f_hi,
         min(bright_t31) AS t_lo, max(bright_t31) AS t_hi, min(confidence) AS c_lo, max(confidence) AS c_hi,
         min(latitude) AS la_lo, max(latitude) AS la_hi, min(longitude) AS lo_lo, max(longitude) AS lo_hi
  FROM imputed
), clean AS (
  SELECT f.fire_id, f.latitude, f.longitude, f.brightness, f.scan, f.track, f.acq_date, f.acq_time,
         f.satellite, f.instrument, f.confidence, f.version, f.bright_t31, f.frp, f.daynight, f."type",
         f.file_name, f.ingested_at, f.mes, f.ano, f.dia_semana, f.estacao, f.hora, f.periodo_dia,
         f.nivel_risco,
         d1.code AS estacao_enc, d2.code AS periodo_dia_enc, d3.code AS nivel_risco_enc,
         d4.code AS daynight_enc, d5.code AS satellite_enc,
         (f.brightness - r.b_lo) / CASE WHEN r.b_hi = r.b_lo THEN 1 ELSE r.b_hi - r.b_lo END AS brightness_norm,
         (f.frp - r.f_lo) / CASE WHEN r.f_hi = r.f_lo THEN 1 ELSE r.f_hi - r.f_lo END AS frp_norm,
         (f.bright_t31 - r.t_lo) / CASE WHEN r.t_hi = r.t_lo THEN 1 ELSE r.t_hi - r.t_lo END AS bright_t31_norm,
         (f.confidence - r.c_lo) / CASE WHEN r.c_hi = r.c_lo THEN 1 ELSE r.c_hi - r.c_lo END AS confidence_norm,
         (f.latitude - r.la_lo) / CASE WHEN r.la_hi = r.la_lo THEN 1 ELSE r.la_hi - r.la_lo END AS latitude_norm,
         (f.longitude - r.lo_lo) / CASE WHEN r.lo_hi = r.lo_lo THEN 1 ELSE r.lo_hi - r.lo_lo END AS longitude_norm
  FROM featured3 f CROSS JOIN ranges r
  JOIN dictionary d1 ON d1.column_name = 'estacao' AND d1.value = coalesce(f.estacao, 'nan')
  JOIN dictionary d2 ON d2.column_name = 'periodo_dia' AND d2.value = coalesce(f.periodo_dia, 'nan')
  JOIN dictionary d3 ON d3.column_name = 'nivel_risco' AND d3.value = coalesce(f.nivel_risco, 'nan')
  JOIN dictionary d4 ON d4.column_name = 'daynight' AND d4.value = coalesce(f.daynight, 'nan')
  JOIN dictionary d5 ON d5.column_name = 'satellite' AND d5.value = coalesce(f.satellite, 'nan')
)
