SELECT column_name, CAST(n_null AS BIGINT) AS n_null, 100.0 * n_null / (SELECT count(*) FROM current_rows) AS pct_null
FROM (UNPIVOT (SELECT count(*) - count(fire_id) AS fire_id, count(*) - count(latitude) AS latitude,
          count(*) - count(longitude) AS longitude, count(*) - count(brightness) AS brightness,
          count(*) - count(scan) AS scan, count(*) - count(track) AS track, count(*) - count(acq_date) AS acq_date,
          count(*) - count(acq_time) AS acq_time, count(*) - count(satellite) AS satellite,
          count(*) - count(instrument) AS instrument, count(*) - count(confidence) AS confidence,
          count(*) - count(version) AS version, count(*) - count(bright_t31) AS bright_t31,
          count(*) - count(frp) AS frp, count(*) - count(daynight) AS daynight, count(*) - count("type") AS "type",
          count(*) - count(file_name) AS file_name, count(*) - count(ingested_at) AS ingested_at
        FROM current_rows) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
WHERE n_null > 0
