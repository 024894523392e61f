WITH nulls AS (
  SELECT column_name, n_null FROM (UNPIVOT (SELECT count(*) - count(fire_id) AS fire_id, count(*) - count(latitude) AS latitude,
          count(*) - count(longitude) AS longitude, count(*) - count(brightness) AS brightness,
          count(*) - count(scan) AS scan, count(*) - count(track) AS track, count(*) - count(acq_date) AS acq_date,
          count(*) - count(acq_time) AS acq_time, count(*) - count(satellite) AS satellite,
          count(*) - count(instrument) AS instrument, count(*) - count(confidence) AS confidence,
          count(*) - count(version) AS version, count(*) - count(bright_t31) AS bright_t31,
          count(*) - count(frp) AS frp, count(*) - count(daynight) AS daynight, count(*) - count("type") AS "type",
          count(*) - count(file_name) AS file_name
        FROM current_rows) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
), fits AS (
  SELECT 'latitude' AS column_name, 'median' AS kind, (SELECT latitude FROM medians) AS numeric_value, CAST(NULL AS VARCHAR) AS text_value
  UNION ALL SELECT 'longitude', 'median', (SELECT longitude FROM medians), NULL
  UNION ALL SELECT 'brightness', 'median', (SELECT brightness FROM medians), NULL
  UNION ALL SELECT 'scan', 'median', (SELECT scan FROM medians), NULL
  UNION ALL SELECT 'track', 'median', (SELECT track FROM medians), NULL
  UNION ALL SELECT 'acq_time', 'median', (SELECT acq_time FROM medians), NULL
  UNION ALL SELECT 'confidence', 'median', (SELECT confidence FROM medians), NULL
  UNION ALL SELECT 'bright_t31', 'median', (SELECT bright_t31 FROM medians), NULL
  UNION ALL SELECT 'frp', 'median', (SELECT frp FROM medians), NULL
  UNION ALL SELECT 'type', 'median', (SELECT "type" FROM medians), NULL
  UNION ALL SELECT 'acq_date', 'mode', NULL, (SELECT acq_date FROM modes)
  UNION ALL SELECT 'satellite', 'mode', NULL, (SELECT satellite FROM modes)
  UNION ALL SELECT 'instrument', 'mode', NULL, (SELECT instrument FROM modes)
  UNION ALL SELECT 'version', 'mode', NULL, (SELECT version FROM modes)
  UNION ALL SELECT 'daynight', 'mode', NULL, (SELECT daynight FROM modes)
)
SELECT f.column_name, f.kind, f.numeric_value, f.text_value FROM fits f JOIN nulls n USING (column_name) WHERE n.n_null > 0
