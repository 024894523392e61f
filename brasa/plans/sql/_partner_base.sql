praw AS (
  SELECT DISTINCT
    CASE WHEN record_ref IN ({TOKENS}) THEN NULL ELSE record_ref END AS record_ref,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN datetime IN ({TOKENS}) THEN NULL ELSE datetime END AS datetime,
    CASE WHEN satellite IN ({TOKENS}) THEN NULL ELSE satellite END AS satellite,
    CASE WHEN daynight IN ({TOKENS}) THEN NULL ELSE daynight END AS daynight,
    CASE WHEN isnan(scan) THEN NULL ELSE scan END AS scan,
    CASE WHEN isnan(track) THEN NULL ELSE track END AS track,
    CAST(confidence AS INTEGER) AS confidence,
    CASE WHEN isnan(frp) THEN NULL ELSE frp END AS frp
  FROM partner_detections
), pfilled AS (
  SELECT record_ref, latitude, longitude,
    coalesce(datetime, (SELECT datetime FROM praw WHERE datetime IS NOT NULL GROUP BY datetime ORDER BY count(*) DESC, datetime LIMIT 1)) AS datetime,
    coalesce(satellite, (SELECT satellite FROM praw WHERE satellite IS NOT NULL GROUP BY satellite ORDER BY count(*) DESC, satellite LIMIT 1)) AS satellite,
    coalesce(daynight, (SELECT daynight FROM praw WHERE daynight IS NOT NULL GROUP BY daynight ORDER BY count(*) DESC, daynight LIMIT 1)) AS daynight,
    coalesce(scan, (SELECT quantile_cont(scan, 0.5) FROM praw)) AS scan,
    coalesce(track, (SELECT quantile_cont(track, 0.5) FROM praw)) AS track,
    coalesce(CAST(confidence AS DOUBLE), (SELECT quantile_cont(CAST(confidence AS DOUBLE), 0.5) FROM praw)) AS confidence,
    coalesce(frp, (SELECT quantile_cont(frp, 0.5) FROM praw)) AS frp
  FROM praw
), cuts AS (SELECT quantile_cont(frp, 0.33) AS cut_low, quantile_cont(frp, 0.66) AS cut_high FROM pfilled)
